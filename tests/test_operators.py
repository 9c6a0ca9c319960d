"""Generic operators on small hand-made tables (nulls and repeats included)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tarmac.operators.graph import connected_components
from tarmac.operators.links import follow_link, lookup
from tarmac.operators.metrics import drill_down, fleet_usage, market_share, median_delay, punctuality
from tarmac.operators.quality import (
    cap_rows,
    dedupe,
    keep_best,
    latest_per_key,
    reject_values,
    require_length,
    require_range,
    require_values,
)
from tarmac.operators.schema import (
    cast_columns,
    date_parts,
    drop_columns,
    ensure_columns,
    first_available,
    rename_columns,
    select_columns,
    stamp_ingestion,
)
from tarmac.sources.io import read_csv, write_csv, write_table


def test_rename_prefers_canonical_then_alias_order(spark):
    df = spark.createDataFrame([("a", "b", "c")], "Code string, CarrierCode string, other string")
    out = rename_columns(df, {"Code": "carrier_code", "CarrierCode": "carrier_code"})
    assert out.columns == ["carrier_code", "CarrierCode", "other"]
    already = spark.createDataFrame([("a", "b")], "carrier_code string, Code string")
    assert rename_columns(already, {"Code": "carrier_code"}).columns == ["carrier_code", "Code"]


def test_ensure_columns_never_nulls_a_column_differing_in_case(spark):
    df = spark.createDataFrame([("AA",)], "CARRIER_CODE string")
    out = ensure_columns(df, {"carrier_code": "string", "carrier_name": "string"})
    assert out.select("carrier_code").first()[0] == "AA"
    assert out.schema["carrier_name"].dataType.simpleString() == "string"


def test_projection_casts_and_choices(spark):
    df = spark.createDataFrame([("12.7", "x", None)], "a string, b string, c int")
    assert select_columns(df, ["b", "zz", "a"]).columns == ["b", "a"]
    with pytest.raises(ValueError, match="zz"):
        select_columns(df, ["zz"], strict=True)
    assert drop_columns(df, ["b", "nope"]).columns == ["a", "c"]
    assert cast_columns(df, {"a": "int", "nope": "int"}).first()["a"] == 12
    chosen = first_available(df, "d", ["c", "a"], lambda _: F.lit(5))
    assert chosen.first()["d"] is None
    fallback = first_available(df, "d", ["zz"], lambda _: F.lit(5))
    assert fallback.first()["d"] == 5


def test_stamp_and_date_parts(spark):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(dt.date(1987, 10, 14), 1)], "d date, Year int")
    out = date_parts(stamp_ingestion(df, at), "d")
    r = out.first()
    assert (r["Year"], r["Month"], r["DayOfMonth"], r["DayOfWeek"]) == (1987, 10, 14, 4)
    assert out.select(F.col("ingestion_ts_utc").cast("long")).first()[0] == int(at.timestamp())


def test_filters(spark):
    df = spark.createDataFrame([("AB", 1990), ("A", 1850), (None, 2000), ("", None), ("UNKNOW", 1995)],
                               "code string, year int")
    assert require_values(df, ["code", "year"]).count() == 3
    assert reject_values(df, "code", ["", "UNKNOW"]).count() == 2
    assert require_length(df, "code", 2).count() == 2
    assert require_range(df, "year", 1900, F.lit(1995)).count() == 2
    with pytest.raises(ValueError):
        require_values(df, ["missing"])


def test_dedupe_keep_best_and_cap(spark):
    df = spark.createDataFrame([("k", 1, "a"), ("k", 3, "b"), ("k", 3, "c"), (None, 1, "x"), (None, 2, "y")],
                               "key string, t int, v string")
    latest = {(r["key"], r["t"], r["v"]) for r in latest_per_key(df, ["key"], "t").collect()}
    assert latest == {("k", 3, "c"), (None, 2, "y")}
    assert dedupe(df, ["key"]).count() == 2
    best = keep_best(df, ["key"], [F.col("t").asc(), F.col("v").asc()])
    assert {(r["key"], r["v"]) for r in best.collect()} == {("k", "a"), (None, "x")}
    assert cap_rows(df, 2).count() == 2 and cap_rows(df, None).count() == 5
    many = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "v")
    for n in (0, 1, 150, 999, 1000, 5000):
        capped = cap_rows(many, n).collect()
        assert len(capped) == min(n, 1000) and len({r["v"] for r in capped}) == len(capped)


def test_cap_is_exact_after_a_shuffle(spark):
    grouped = spark.range(0, 100_000).groupBy("id").agg(*(F.max("id").alias(f"c{i}") for i in range(12)))
    for n in (50_000, 99_999, 200_000):
        assert cap_rows(grouped, n).count() == min(n, 100_000)


def test_unfinished_components_raise(spark):
    chain = spark.range(0, 12).selectExpr("id AS src", "id + 1 AS dst")
    vertices = spark.range(0, 13)
    assert {r["component"] for r in connected_components(vertices, chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(vertices, chain, max_rounds=3)


def test_long_chains_take_few_rounds(spark):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)) + [(5000, 4000), (4000, 3000)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*ids, 3000, 4000, 5000, 6000]], "id long")
    found = dict(map(tuple, connected_components(vertices, edges, max_rounds=20).collect()))
    assert found == dict.fromkeys(ids, 0) | {3000: 3000, 4000: 3000, 5000: 3000, 6000: 6000}


def test_measures(spark):
    df = spark.createDataFrame(
        [("A", 1, 20, "T1", dt.date(2000, 1, 1), 100, 60), ("A", 2, None, "T1", dt.date(2000, 1, 1), None, 30),
         ("A", 10, 14, "T2", dt.date(2000, 1, 2), 50, None), ("A", 11, 15, "T1", dt.date(2000, 1, 3), 10, 10),
         (None, None, None, "T3", dt.date(2000, 1, 4), None, None)],
        "Carrier string, DepDelay int, ArrDelay int, TailNum string, FlightDate date, Distance int, "
        "ScheduledElapsedTime int")
    med = {r["Carrier"]: r["median_DepDelay"] for r in median_delay(df, "DepDelay", "Carrier").collect()}
    assert med == {"A": 6.0, None: None}
    shares = market_share(df, "Carrier").collect()
    assert math_sum(r["share"] for r in shares) == pytest.approx(1.0)
    p = {r["Carrier"]: (r["flights"], r["known"], r["late"], r["on_time_rate"])
         for r in punctuality(df, "Carrier").collect()}
    assert p == {"A": (4, 3, 2, pytest.approx(1 / 3)), None: (1, 0, 0, None)}
    f = {r["TailNum"]: tuple(r)[1:] for r in fleet_usage(df).collect()}
    assert f["T1"] == (3, 2, 110, 100) and f["T3"] == (1, 1, None, None)
    picked = drill_down(df, equals={"TailNum": "T1"}, within={"Carrier": ["A"]}, ranges={"DepDelay": (2, None)})
    assert picked.count() == 2


def math_sum(values):
    return sum(values)


def test_links(spark):
    fact = spark.createDataFrame([("JFK",), ("LAX",), (None,)], "Dest string")
    dim = spark.createDataFrame([(" JFK", "Kennedy", "NY"), ("JFK", "Kennedy 2", "NY"), ("SFO", "SF", "CA")],
                                "iata string, airport string, state string")
    joined = lookup(fact, dim, "Dest", "iata", {"airport": "DestName"})
    assert joined.count() == 4 and joined.where(F.col("DestName").isNull()).count() == 2
    linked = follow_link(dim.where("state = 'NY'"), fact, "iata", "Dest", trim_source=True)
    assert [r["Dest"] for r in linked.collect()] == ["JFK"]


def test_csv_and_table_round_trips(spark, tmp_path):
    # Made-up carrier rows for the test: commas, quotes, tabs, padding and non-ASCII letters.
    rows = [("AA", "Alpha, Inc."), ("BB", 'The "B" Line'), ("CC", "\tTabbed"), ("DD", " padded "),
            ("EE", "Åre Flyg"), ("FF", None), ("GG", "")]
    df = spark.createDataFrame(rows, "Code string, Description string")
    write_csv(df, str(tmp_path / "csv"))
    back = {r["Code"]: r["Description"] for r in read_csv(spark, str(tmp_path / "csv")).collect()}
    expected = {k: (v if v != "" else None) for k, v in rows}
    assert back == expected
    write_table(df.withColumn("p", F.lit(1)), str(tmp_path / "tbl"), partition_by=("p",))
    assert spark.read.parquet(str(tmp_path / "tbl")).count() == len(rows)
