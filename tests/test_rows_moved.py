"""Jobs over many flights send each row over the network once, however many steps need a flight's rows together."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tarmac.plans import data_quality, history
from tarmac.plans.airline import clean_flights
from tarmac.streaming import flights as streaming

JOBS = ["stream_enrich_flights", "stream_publish_flights", "incremental_flight_load"]


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", JOBS)
def test_merged_months_are_stored_where_they_are(spark, sf, monkeypatch, job):
    """The tables are written from rows that lie together by month already, without a further exchange."""
    written, replace = [], streaming.replace_months

    def watched(df, table, gathered=False):
        written.append(gathered and exchanges(df) == 0)
        replace(df, table, gathered)

    monkeypatch.setattr(streaming, "replace_months", watched)
    result = getattr(streaming, f"{job}_job")(spark, sf)
    assert written and all(written)
    assert result.count() > 0


@pytest.mark.parametrize("job", JOBS)
def test_months_are_stored_without_a_sort(spark, sf, monkeypatch, job):
    """Rows read from stored months are not sorted to be stored by month again, which spills once a task has many."""
    plans, replace, setting = [], streaming.replace_months, spark.conf.get(streaming.OPEN_FILES_CONF)

    def watched(df, table, gathered=False):
        session, name = df.sparkSession, f"months_{uuid.uuid4().hex}"
        columns = ", ".join(f"{c} {kind}" for c, kind in df.dtypes)
        session.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (flight_month) "
                    f"LOCATION '{tempfile.mkdtemp(prefix='stream-months-', dir='/tmp')}'")
        df.select(*(c for c in df.columns if c != "flight_month"), "flight_month").createOrReplaceTempView(f"{name}_rows")
        plans.append(session.sql(f"EXPLAIN INSERT OVERWRITE TABLE {name} SELECT * FROM {name}_rows").first()[0])
        session.sql(f"DROP TABLE {name}")
        replace(df, table, gathered)

    monkeypatch.setattr(streaming, "replace_months", watched)
    assert getattr(streaming, f"{job}_job")(spark, sf).count() > 0
    assert plans and all("InsertIntoHadoopFsRelation" in p and "Sort" not in p for p in plans)
    assert spark.conf.get(streaming.OPEN_FILES_CONF) == setting


@pytest.fixture(scope="module")
def backlog(spark):
    """250 files of one flight each, all in the same month, made up for this test."""
    folder = f"{tempfile.mkdtemp(prefix='stream-backlog-', dir='/tmp')}/inbox"
    clock = {c: F.lit(at * 3_600_000_000) for c, at in (("CRSDepTime", 9), ("DepTime", 9), ("CRSArrTime", 11), ("ArrTime", 11))}
    spark.range(0, 250, 1, 250).select(
        F.lit(1_104_537_600_000_000).alias("Year_Month_Day_Micros"), F.lit("AA").alias("UniqueCarrier"), F.col("id").alias("FlightNum"),
        F.lit("JFK").alias("Origin"), F.lit("LAX").alias("Dest"), F.lit("N1").alias("TailNum"), *(v.alias(c) for c, v in clock.items()),
        F.lit("0").alias("ArrDelay"), F.lit(120).alias("CRSElapsedTime"), F.lit(2475).alias("Distance"),
        F.lit(dt.datetime(2005, 1, 2)).alias("landed_at")).write.parquet(folder)
    return folder


@pytest.mark.parametrize("job", ["stream_publish_flights", "incremental_flight_load"])
def test_a_backlog_of_many_files_is_merged_once(spark, backlog, monkeypatch, job):
    """Stored months are not moved again for each part of the files that wait."""
    merges, replace = [], streaming.replace_months
    monkeypatch.setattr(streaming, "replace_months", lambda *args, **kwargs: merges.append(1) or replace(*args, **kwargs))
    root = tempfile.mkdtemp(prefix="stream-once-", dir="/tmp")
    assert getattr(streaming, job)(spark, backlog, f"{root}/table", f"{root}/ck").count() == 250
    assert len(merges) == 1


def test_one_exchange_serves_the_choice_of_a_row_and_its_month(spark):
    rows = [(dt.date(2005, 1, d), "AA", n, None, "Y", n % 2, dt.datetime(2005, 2, at)) for d in (1, 2) for n in (1, 2) for at in (1, 2, 3)]
    table = spark.createDataFrame(rows, "FlightDate date, Carrier string, FlightNumber long, Origin string, Dest string, x int, landed_at timestamp")
    for pick, day in ((streaming.latest_flights, 3), (streaming.first_landed, 1)):
        picked = pick(streaming.gather_flights(table), streaming.MERGE_KEY)
        assert exchanges(picked) == 1
        found = picked.select("flight_month", F.dayofmonth("landed_at")).collect()
        assert sorted(map(tuple, found)) == [("2005-01", day)] * 4


def test_repeated_keys_take_one_exchange(spark):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 7), ("b", 1, 1), (None, None, 3), (None, None, 4)]
    found = data_quality.repeated_key_versions(spark.createDataFrame(rows, "k string, x int, at int"), ["k"], "at")
    assert exchanges(found) == 1
    assert sorted(map(tuple, found.collect()), key=str) == [("a", 3, 2, 5, 7), (None, 2, 2, 3, 4)]


def test_flight_versions_take_one_exchange(spark, sf):
    clean = clean_flights(spark.read.parquet(f"{sf}/flight_records.parquet"))
    assert exchanges(history.flight_versions(clean)) == 1
