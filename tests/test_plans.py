"""Physical plan shapes: pushdown, broadcast joins, a narrow cleaning stage and no Python evaluation."""

import os
import re

import pytest

from tarmac.plans import common, data_quality, reports, rotations, star


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_narrow_and_pushes_filters(spark, sf):
    text = plan(star.clean_flight_records(spark, sf))
    assert "Exchange" not in text
    assert "IsNotNull(Year_Month_Day_Micros)" in text and "IsNotNull(CRSDepTime)" in text


def test_publishing_shuffles_once_with_a_partial_step(spark, sf):
    text = plan(common.published(spark, sf))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("WindowGroupLimit") == 2


def test_enrichment_broadcasts_all_four_dimension_joins(spark, sf):
    text = plan(star.enriched_rows(spark, sf))
    assert text.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in text


def test_enrichment_falls_back_to_shuffle_joins_past_the_bound(spark, sf):
    spark.conf.set("spark.tarmac.broadcast.maxRows", "10")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(star.enriched_rows(spark, sf))
        assert "BroadcastHashJoin" not in text
    finally:
        spark.conf.unset("spark.tarmac.broadcast.maxRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


@pytest.mark.parametrize("job", [star.enriched_rows, reports.carrier_share_and_median_delay,
                                 reports.route_summary, data_quality.dimension_orphans,
                                 rotations.tail_rotation_breaks, reports.airport_hub_concentration])
def test_no_python_evaluation(spark, sf, job):
    text = plan(job(spark, sf))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_reports_read_only_what_they_need(spark, sf):
    text = plan(reports.carrier_market_share(spark, sf))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    assert len(scans) == 1 and len(scans[0].split(",")) == 7
    before_shuffle = text[text.rindex("Exchange"):]
    assert "Sort" not in before_shuffle and "landed_at" not in before_shuffle


def test_a_large_registry_leaves_the_other_dimensions_broadcast(spark, sf):
    rows = {name: spark.read.parquet(f"{sf}/{name}.parquet").count()
            for name in ("airport_list", "carrier_codes", "plane_registry")}
    limit = sorted(rows.values())[1]
    assert max(rows.values()) > limit
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.tarmac.broadcast.maxRows", str(limit))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = common.small_dimensions(spark, sf)
        assert sorted(small.values()) == [False, True, True]
        text = plan(star.enriched_rows(spark, sf))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" in text
    finally:
        spark.conf.unset("spark.tarmac.broadcast.maxRows")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
