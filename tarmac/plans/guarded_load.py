"""A nightly load with a gate: new star tables are shown to readers only if they pass every check.

Each run builds its tables in a folder of its own. Which version readers see is
recorded in a small list beside them, to which a run that passed adds its own
version. So all five tables change at once, a failed or broken run changes
nothing, and earlier versions stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.airline import STAR_TABLES, reject_reason
from tarmac.plans.data_quality import DIMENSION_ORPHANS_SQL, FLIGHT_QUALITY_REPORT_SQL, LINKS, link_orphans, link_targets
from tarmac.plans.star import BUILD_STAR_SQL, stored_star
from tarmac.session import run_folder
from tarmac.sources.io import raw_table, read_table

# Share of the tested rows, in percent, that may fail a check.
LIMIT_PERCENT = 5
VERSIONS = "version string, published_at timestamp"

GUARDED_STAR_LOAD_SQL = f"""
WITH n AS ({BUILD_STAR_SQL}),
  flights AS (SELECT row_count AS n FROM n WHERE table_name = 'flights'),
  enriched AS (SELECT row_count AS n FROM n WHERE table_name = 'flights_enriched'),
  q AS ({FLIGHT_QUALITY_REPORT_SQL}),
  c AS (SELECT 'rejected' AS check_name, CAST(sum(rows) AS BIGINT) AS tested,
               CAST(sum(rows) FILTER (WHERE reason NOT IN ('published', 'repeated_key')) AS BIGINT) AS failed FROM q
        UNION ALL SELECT link, flights.n, orphan_flights + null_flights FROM ({DIMENSION_ORPHANS_SQL}) o, flights
        UNION ALL SELECT 'repeated', enriched.n, enriched.n - flights.n FROM enriched, flights)
SELECT *, failed * 100 <= {LIMIT_PERCENT} * tested AS passed, bool_and(failed * 100 <= {LIMIT_PERCENT} * tested) OVER () AS published FROM c
"""


def check_star(raw: DataFrame, tables: dict[str, DataFrame], limit_percent: float = LIMIT_PERCENT) -> list[tuple[str, int, int, bool]]:
    """(check, rows tested, rows failed, passed) of new star tables: rejected raw rows, links that lead nowhere, repeated flights."""
    tested, rejected = raw.agg(F.count(F.lit(1)), F.count(reject_reason(raw))).first()
    flights, enriched = tables["flights"].count(), tables["flights_enriched"].count()
    orphans = link_orphans(tables["flights"], link_targets(tables["carriers"], tables["airports"], tables["planes"]))
    failed = {r["link"]: r["orphan_flights"] + r["null_flights"] for r in orphans.collect()}
    checks = [("rejected", tested, rejected), *((link, flights, failed[link]) for link in LINKS), ("repeated", enriched, enriched - flights)]
    return [(name, n, bad, bad * 100 <= limit_percent * n) for name, n, bad in checks]


def published_version(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The star tables that readers see: those of the run that was published last; none before the first."""
    versions = spark.createDataFrame([], VERSIONS)
    if _exists(spark, f"{target}/published"):
        versions = spark.read.schema(VERSIONS).parquet(f"{target}/published")
    last = versions.orderBy(F.desc("published_at"), "version").first()
    return {name: read_table(spark, f"{target}/versions/{last['version']}/{name}") for name in STAR_TABLES} if last else {}


def _exists(spark: SparkSession, path: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def guarded_star_load(spark: SparkSession, data_dir: str, target: str | None = None, limit_percent: float = LIMIT_PERCENT) -> DataFrame:
    """Build the star tables aside, check them, and publish them under ``target`` if every check passes.

    Returns one row per check and whether the tables were published.
    """
    target, version = target or run_folder(spark, "guarded_star"), uuid.uuid4().hex
    tables = stored_star(spark, data_dir, f"{target}/versions/{version}")
    checks = check_star(raw_table(spark, data_dir, "flight_records"), tables, limit_percent)
    publish = all(passed for *_, passed in checks)
    if publish:
        spark.createDataFrame([(version,)], "version string").withColumn("published_at", F.current_timestamp()) \
            .coalesce(1).write.mode("append").parquet(f"{target}/published")
    return spark.createDataFrame([(*check, publish) for check in checks],
                                 "check_name string, tested bigint, failed bigint, passed boolean, published boolean")
