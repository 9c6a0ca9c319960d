"""Loading the raw inputs and the clean layer that most jobs start from."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.links import estimated_bytes
from tarmac.plans.airline import (
    FLIGHT_KEY,
    PUBLISHED_COLUMNS,
    clean_airports,
    clean_carriers,
    clean_flights,
    clean_planes,
    latest_flights,
    published_projection,
    publish_flights,
)
from tarmac.session import broadcast_byte_limit, broadcast_row_limit
from tarmac.sources.io import raw_table


def raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "flight_records")


def clean_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(raw_flights(spark, data_dir))


def published(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    """Published flights over flight_records, stamped."""
    return publish_flights(raw_flights(spark, data_dir), at=at)


def published_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Published flights without the stamp, for reports.

    With ``columns`` only the flight key and those columns are carried, so the
    scan and the shuffle hold nothing else; with none of them a row is just its
    key, and a distinct does.
    """
    if columns is None:
        return published(spark, data_dir).drop("ingestion_ts_utc")
    clean = clean_flight_rows(spark, data_dir)
    if not columns:
        return clean.select(*FLIGHT_KEY).distinct()
    wanted = [c for c in PUBLISHED_COLUMNS if c in FLIGHT_KEY or c in columns]
    landed = [c for c in clean.columns if c == "landed_at"]
    return latest_flights(clean.select(*wanted, *landed)).select(*wanted)


def carriers(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None) -> DataFrame:
    return clean_carriers(raw_table(spark, data_dir, "carrier_codes"), at=at)


def dimension_fits_broadcast(spark: SparkSession, data_dir: str, *names: str) -> bool:
    """Whether a join side built from the raw tables ``names`` together may be broadcast.

    Cleaning only filters, projects and deduplicates, so the raw size bounds
    the clean one; counting the raw Parquet rows reads only footers. Both the
    rows and the estimated bytes must stay within the session's limits.
    """
    limit = broadcast_row_limit(spark)
    tables = [raw_table(spark, data_dir, name) for name in names]
    if sum(estimated_bytes(t) for t in tables) > broadcast_byte_limit(spark):
        return False
    return sum(t.limit(limit + 1).count() for t in tables) <= limit


def small_dimensions(spark: SparkSession, data_dir: str) -> dict[str, bool]:
    """For each dimension of the star on its own, whether it may be broadcast."""
    sources = {"airports": "airport_list", "carriers": "carrier_codes", "planes": "plane_registry"}
    return {name: dimension_fits_broadcast(spark, data_dir, raw) for name, raw in sources.items()}


def planes(spark: SparkSession, data_dir: str, at: _dt.datetime | None = None,
           as_of: _dt.date | None = None) -> DataFrame:
    return clean_planes(raw_table(spark, data_dir, "plane_registry"), as_of=as_of, at=at)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_airports(raw_table(spark, data_dir, "airport_list"))


__all__ = ["airports", "carriers", "clean_flight_rows", "planes", "published", "published_projection",
           "published_rows", "raw_flights", "small_dimensions"]
