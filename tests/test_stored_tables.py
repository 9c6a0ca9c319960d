"""Jobs that store tables: the star schema and the month-partitioned flights."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.plans import reports, star


def test_build_star_writes_five_tables_with_one_stamp(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="star-", dir="/tmp")
    counts = {r["table_name"]: r["row_count"] for r in star.star_schema_tables(spark, sf, output=out).collect()}
    assert set(counts) == {"flights", "carriers", "planes", "airports", "flights_enriched"}
    stamps = set()
    for name in ("flights", "carriers", "planes", "flights_enriched"):
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.count() == counts[name]
        stamps |= {r[0] for r in stored.select("ingestion_ts_utc").distinct().collect()}
    assert len(stamps) == 1
    assert "ingestion_ts_utc" not in spark.read.parquet(f"{out}/airports").columns
    again = {r["table_name"]: r["row_count"] for r in star.star_schema_tables(spark, sf, output=out).collect()}
    assert again == counts


def test_partitioned_flights_prune_to_one_month(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="by-month-", dir="/tmp")
    counts = star.partitioned_flight_counts(spark, sf, output=out)
    total = counts.agg(F.sum("flights")).first()[0]
    assert total == star.published_flights(spark, sf).count()
    one = spark.read.parquet(out).where((F.col("Year") == 2006) & (F.col("Month") == 1))
    scan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in scan and "(Year#" in scan.split("PartitionFilters: [")[1].split("]")[0]
    only_folder = spark.read.parquet(f"{out}/Year=2006/Month=1")
    assert one.count() == only_folder.count() > 0


@pytest.mark.parametrize("job", [star.published_flights, star.flights_from_both_dumps, star.carrier_dimension,
                                 star.carrier_dimension_from_dumps, star.plane_dimension, star.airport_dimension,
                                 star.enriched_flights])
def test_a_job_stores_its_table_and_a_rerun_replaces_it(spark, data_root, job):
    sf = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="stored-", dir="/tmp")
    job(spark, sf, output=out)
    first = spark.read.parquet(out).drop("ingestion_ts_utc").toPandas()
    again = job(spark, sf, output=out).drop("ingestion_ts_utc").toPandas()
    assert len(first) > 0
    assert sorted(map(str, first.itertuples(index=False))) == sorted(map(str, again.itertuples(index=False)))


def test_reports_read_a_stored_table(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    flights = star.published_flights(spark, sf)
    for report in (reports.carrier_market_share, reports.carrier_punctuality, reports.airport_hub_concentration,
                   reports.route_summary, reports.carrier_monthly_on_time_trend, reports.overall_median_delay):
        stored, raw = report(spark, sf, flights=flights).toPandas(), report(spark, sf).toPandas()
        assert sorted(map(str, stored.round(9).itertuples(index=False))) == \
            sorted(map(str, raw.round(9).itertuples(index=False)))
