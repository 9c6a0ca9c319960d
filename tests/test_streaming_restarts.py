"""Streaming jobs over a dump that arrives in several files, with a stop and a restart in between."""

import os
import shutil
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac.plans import common, reports, star
from tarmac.streaming import flights as streaming
from tests.reference_check import assert_matches, duck


@pytest.fixture(scope="module")
def parts(spark, data_root):
    """flight_records split into three files by landing time, in a scratch folder of this test run."""
    source = os.path.join(data_root, "sf0.001", "flight_records.parquet")
    raw = spark.read.parquet(source)
    ordered = raw.withColumn("__us", F.unix_micros("landed_at"))
    q1, q2 = ordered.approxQuantile("__us", [0.33, 0.66], 0.0)
    scratch = tempfile.mkdtemp(prefix="stream-parts-", dir="/tmp")
    pieces = [ordered.where(F.col("__us") <= q1), ordered.where((F.col("__us") > q1) & (F.col("__us") <= q2)),
              ordered.where(F.col("__us") > q2)]
    files = []
    for i, piece in enumerate(pieces):
        out = f"{scratch}/piece{i}"
        piece.drop("__us").coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append(os.path.join(out, name))
    return source, files


def _feed(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files[:upto]):
        target = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(f, target)


def test_upsert_across_batches_and_restart(spark, parts, data_root):
    source, files = parts
    root = tempfile.mkdtemp(prefix="stream-upsert-", dir="/tmp")
    inbox = f"{root}/inbox"
    _feed(files, inbox, 2)
    streaming.incremental_flight_load(spark, inbox, f"{root}/target", f"{root}/ck")
    _feed(files, inbox, 3)
    final = streaming.incremental_flight_load(spark, inbox, f"{root}/target", f"{root}/ck")
    again = streaming.incremental_flight_load(spark, inbox, f"{root}/target", f"{root}/ck")
    batch = star.published_flights(spark, os.path.join(data_root, "sf0.001")).drop("ingestion_ts_utc")
    assert final.drop("landed_at").exceptAll(batch).count() == 0
    assert batch.exceptAll(final.drop("landed_at")).count() == 0
    assert again.exceptAll(final).count() == 0 and final.exceptAll(again).count() == 0


def test_restart_in_the_middle_of_a_month_replacement(spark, parts):
    """The last batch is not committed and one month's folder is gone: a restart gives the same table."""
    _, files = parts
    root = tempfile.mkdtemp(prefix="stream-stop-", dir="/tmp")
    _feed(files, f"{root}/inbox", 3)
    whole = streaming.incremental_flight_load(spark, f"{root}/inbox", f"{root}/target", f"{root}/ck").toPandas()
    commits = sorted((f for f in os.listdir(f"{root}/ck/commits") if f.isdigit()), key=int)
    for name in (commits[-1], f".{commits[-1]}.crc"):
        if os.path.exists(f"{root}/ck/commits/{name}"):
            os.remove(f"{root}/ck/commits/{name}")
    load = streaming.load_id(spark, f"{root}/ck")
    staged = spark.read.parquet(f"{root}/target/_staging/batch_id={load}-{commits[-1]}")
    shutil.rmtree(f"{root}/target/table/flight_month={staged.first()['flight_month']}")
    again = streaming.incremental_flight_load(spark, f"{root}/inbox", f"{root}/target", f"{root}/ck").toPandas()
    assert sorted(map(str, again.itertuples(index=False))) == sorted(map(str, whole.itertuples(index=False)))


def test_first_landed_jobs_across_batches(spark, parts, data_root):
    source, files = parts
    root = tempfile.mkdtemp(prefix="stream-first-", dir="/tmp")
    inbox = f"{root}/inbox"
    _feed(files, inbox, 1)
    streaming.stream_hourly_delay(spark, inbox, f"{root}/hourly", f"{root}/ck_h")
    _feed(files, inbox, 3)
    hourly = streaming.stream_hourly_delay(spark, inbox, f"{root}/hourly", f"{root}/ck_h")
    published = common.published_rows(spark, os.path.join(data_root, "sf0.001"))
    assert hourly.agg(F.sum("departures")).first()[0] == published.count()
    share = streaming.stream_carrier_share(spark, inbox, f"{root}/share", f"{root}/ck_s")
    batch = reports.carrier_market_share(spark, os.path.join(data_root, "sf0.001"))
    assert share.select("Carrier", "flights").exceptAll(batch.select("Carrier", "flights")).count() == 0


def test_the_earliest_landing_wins_in_any_file_order(spark, parts, data_root):
    """Later landings arrive first, in runs of their own; the result is that of the whole dump in order."""
    _, files = parts
    root = tempfile.mkdtemp(prefix="stream-order-", dir="/tmp")
    con = duck(os.path.join(data_root, "sf0.001"))
    dims = {"airports": common.airports, "carriers": common.carriers, "planes": common.planes}
    dims = {name: load(spark, os.path.join(data_root, "sf0.001")) for name, load in dims.items()}
    for n in (1, 2, 3):
        _feed(files[::-1], f"{root}/inbox", n)
        hourly = streaming.stream_hourly_delay(spark, f"{root}/inbox", f"{root}/hourly", f"{root}/ck_h")
        gold = streaming.stream_enrich_flights(spark, f"{root}/inbox", dims, f"{root}/gold", f"{root}/ck_g")
    assert_matches(hourly, con, streaming.STREAM_HOURLY_DELAY_SQL)
    assert_matches(gold, con, streaming.STREAM_ENRICH_FLIGHTS_SQL)
    assert len(os.listdir(f"{root}/hourly/_staging")) <= 3


def _rows(df):
    return sorted(str(tuple(None if x != x else x for x in r)) for r in df.drop("ingestion_ts_utc").toPandas().itertuples(index=False))


@pytest.mark.parametrize("job", ["incremental_flight_load", "stream_publish_flights", "stream_carrier_share", "stream_hourly_delay",
                                 "stream_late_quarantine", "stream_enrich_flights"])
def test_a_new_checkpoint_over_an_existing_table(spark, parts, data_root, job):
    """Part of the dump is loaded, then all of it under a new checkpoint: the rows are those of a fresh load."""
    source, files = parts
    root = tempfile.mkdtemp(prefix="stream-anew-", dir="/tmp")
    sf = os.path.join(data_root, "sf0.001")
    dims = [{"airports": common.airports(spark, sf), "carriers": common.carriers(spark, sf), "planes": common.planes(spark, sf)}] \
        if job == "stream_enrich_flights" else []
    load = getattr(streaming, job)
    _feed(files, f"{root}/inbox", 1)
    load(spark, f"{root}/inbox", *dims, f"{root}/table", f"{root}/ck1")
    _feed(files, f"{root}/inbox", 3)
    assert _rows(load(spark, f"{root}/inbox", *dims, f"{root}/table", f"{root}/ck2")) == _rows(load(spark, source, *dims, f"{root}/fresh", f"{root}/ck3"))


def test_only_changed_flights_get_a_new_stamp(spark, parts, data_root):
    """A second file corrects one flight, sends an older state of another and repeats a third."""
    _, files = parts
    root = tempfile.mkdtemp(prefix="stream-stamps-", dir="/tmp")

    def load():
        table = streaming.stream_publish_flights(spark, f"{root}/inbox", f"{root}/table", f"{root}/ck")
        return {tuple(r[c] for c in streaming.FLIGHT_KEY): r for r in table.collect()}

    _feed(files, f"{root}/inbox", 1)
    before = load()
    resent = spark.read.parquet(files[0]).where("TailNum LIKE 'N%' AND Year_Month_Day_Micros IS NOT NULL AND CRSDepTime IS NOT NULL") \
        .dropDuplicates(["Year_Month_Day_Micros", "UniqueCarrier", "FlightNum"]).limit(3).toPandas()
    resent["landed_at"] += pd.to_timedelta([1, -1, 0], "D")
    resent.loc[:1, "TailNum"] = "N777XX"
    spark.createDataFrame(resent, spark.read.parquet(files[0]).schema).coalesce(1).write.parquet(f"{root}/resent")
    _feed(files[:1] + [f"{root}/resent/{f}" for f in os.listdir(f"{root}/resent") if f.endswith(".parquet")], f"{root}/inbox", 2)
    after = load()
    changed = [k for k in before if after[k] != before[k]]
    assert len(after) == len(before) and len(changed) == 1
    assert after[changed[0]]["TailNum"] == "N777XX" and after[changed[0]]["ingestion_ts_utc"] > before[changed[0]]["ingestion_ts_utc"]
    assert load() == after


def test_the_streamed_table_is_the_published_one(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    streamed, published = streaming.stream_publish_flights_job(spark, sf), star.published_flights(spark, sf)
    assert streamed.dtypes == published.dtypes and _rows(streamed) == _rows(published)
    assert streamed.where("ingestion_ts_utc IS NULL").count() == 0
