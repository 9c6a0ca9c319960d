"""Jobs that build the star schema's tables from the raw dumps in a data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results in DuckDB's dialect over the raw tables
registered as views under their own names; the test suite compares the two.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import common
from tarmac.plans.airline import (
    FLIGHT_KEY,
    PUBLISHED_COLUMNS,
    build_star,
    clean_airports,
    clean_carriers,
    clean_flights,
    clean_planes,
    conform_flight_dumps,
    enrich_flights,
    publish_flights,
)
from tarmac.session import run_folder
from tarmac.sources.io import raw_table, write_table

# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the clean layer, composed by the report modules.
# ---------------------------------------------------------------------------------------------

# Cleaned flight_records rows, in clean_flights column order.
CLEAN_FLIGHTS_SQL = """
SELECT Year_Month_Day_Micros, Carrier, FlightNumber, Origin, Dest, TailNum, CRSDepTime, DepTime,
       CRSArrTime, ArrTime, ArrDelay, ScheduledElapsedTime, Distance, landed_at, FlightDate,
       CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month,
       CAST(day(FlightDate) AS INTEGER) AS DayOfMonth, CAST(dayofweek(FlightDate) + 1 AS INTEGER) AS DayOfWeek,
       ScheduledDepTime, ScheduledArrTime, ActualDepTime, ActualArrTime,
       CAST(trunc((epoch(ActualDepTime) - epoch(ScheduledDepTime)) / 60) AS INTEGER) AS DepDelay
FROM (
  SELECT Year_Month_Day_Micros, upper(trim(UniqueCarrier, ' ')) AS Carrier, FlightNum AS FlightNumber,
         upper(trim(Origin, ' ')) AS Origin, upper(trim(Dest, ' ')) AS Dest, upper(trim(TailNum, ' ')) AS TailNum,
         CRSDepTime, DepTime, CRSArrTime, ArrTime,
         TRY_CAST(trunc(TRY_CAST(ArrDelay AS DOUBLE)) AS INTEGER) AS ArrDelay,
         CRSElapsedTime AS ScheduledElapsedTime, Distance, landed_at, FlightDate,
         CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSDepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledDepTime,
         CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledArrTime,
         CAST(FlightDate AS TIMESTAMP) + to_seconds(((DepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualDepTime,
         CAST(FlightDate AS TIMESTAMP) + to_seconds(((ArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualArrTime
  FROM (
    SELECT *, CAST(DATE '1970-01-01' + CAST((Year_Month_Day_Micros - ((Year_Month_Day_Micros % 86400000000 + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS DATE) AS FlightDate
    FROM flight_records
  )
)
WHERE FlightDate IS NOT NULL AND ScheduledDepTime IS NOT NULL AND TailNum IS NOT NULL
  AND TailNum NOT IN ('', 'UNKNOW')
"""

def _tod(col: str) -> str:
    return f"(({col} % 86400000000 + 86400000000) % 86400000000) // 1000000"


def _nearest(diff: str) -> str:
    return (f"CASE WHEN {diff} IS NULL THEN 0 WHEN abs({diff} - 86400) <= abs({diff}) AND abs({diff} - 86400) <= "
            f"abs({diff} + 86400) THEN -1 WHEN abs({diff}) <= abs({diff} + 86400) THEN 0 ELSE 1 END")


# clean_flights with the midnight fix: arrivals before departure move to the next day, actual times to
# the day before, of or after their schedule's own day that is nearest to it, earlier day on a 12-hour tie.
CLEAN_FLIGHTS_ROLLOVER_SQL = f"""
SELECT Year_Month_Day_Micros, Carrier, FlightNumber, Origin, Dest, TailNum, CRSDepTime, DepTime, CRSArrTime, ArrTime,
       ArrDelay, ScheduledElapsedTime, Distance, landed_at, FlightDate, Year, Month, DayOfMonth, DayOfWeek,
       d0 + to_seconds(s_dep) AS ScheduledDepTime,
       d0 + to_seconds(s_arr + 86400 * arr_off) AS ScheduledArrTime,
       d0 + to_seconds(a_dep + 86400 * {_nearest("a_dep - s_dep")}) AS ActualDepTime,
       d0 + to_seconds(a_arr + 86400 * (arr_off + {_nearest("a_arr - s_arr")})) AS ActualArrTime,
       CAST(trunc((a_dep + 86400 * {_nearest("a_dep - s_dep")} - s_dep) / 60) AS INTEGER) AS DepDelay
FROM (
  SELECT *, CAST(FlightDate AS TIMESTAMP) AS d0, {_tod("CRSDepTime")} AS s_dep, {_tod("CRSArrTime")} AS s_arr,
         {_tod("DepTime")} AS a_dep, {_tod("ArrTime")} AS a_arr,
         CASE WHEN {_tod("CRSArrTime")} < {_tod("CRSDepTime")} THEN 1 ELSE 0 END AS arr_off
  FROM ({CLEAN_FLIGHTS_SQL}) c
)
"""


def published_sql(*columns: str, clean: str = CLEAN_FLIGHTS_SQL) -> str:
    """Published flight rows as SQL: the flight key and ``columns``, from the row that landed last.

    Rows that landed at the same instant are told apart by ``columns`` in
    descending order, as the Spark job does.
    """
    wanted = [c for c in PUBLISHED_COLUMNS if c in FLIGHT_KEY or c in columns]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["landed_at", *[c for c in wanted if c not in FLIGHT_KEY]])
    return f"""
SELECT {", ".join(wanted)} FROM ({clean}) c
QUALIFY row_number() OVER (PARTITION BY {", ".join(FLIGHT_KEY)} ORDER BY {order}) = 1
"""


PUBLISHED_ROWS_SQL = published_sql(*PUBLISHED_COLUMNS)

PUBLISH_FLIGHTS_SQL = f"SELECT *, current_timestamp AS ingestion_ts_utc FROM ({PUBLISHED_ROWS_SQL}) p"

# Cleaned flight_dump_recent rows in published columns plus landed_at: DepDelay from DEP_DELAY, never computed.
RECENT_CLEAN_ROWS_SQL = """
SELECT FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance,
       CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSDepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledDepTime,
       CAST(FlightDate AS TIMESTAMP) + to_seconds(((DepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualDepTime,
       CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledArrTime,
       CAST(FlightDate AS TIMESTAMP) + to_seconds(((ArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualArrTime,
       DepDelay, ArrDelay, ScheduledElapsedTime, landed_at
FROM (
  SELECT CAST(DATE '1970-01-01' + CAST((FlightDateMicros - ((FlightDateMicros % 86400000000 + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS DATE) AS FlightDate,
         upper(trim(Carrier, ' ')) AS Carrier, FlightNum AS FlightNumber, upper(trim(TailNum, ' ')) AS TailNum,
         upper(trim(Origin, ' ')) AS Origin, upper(trim(Dest, ' ')) AS Dest, Distance, CRSDepTime, DepTime, CRSArrTime,
         ArrTime, TRY_CAST(trunc(TRY_CAST(DEP_DELAY AS DOUBLE)) AS INTEGER) AS DepDelay, ArrDelay,
         CRSElapsedTime AS ScheduledElapsedTime, landed_at
  FROM flight_dump_recent)
WHERE FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL AND TailNum IS NOT NULL AND TailNum NOT IN ('', 'UNKNOW')
"""

_LATEST_ORDER = """ORDER BY landed_at DESC NULLS LAST, TailNum DESC NULLS LAST, Distance DESC NULLS LAST,
           ScheduledDepTime DESC NULLS LAST, ActualDepTime DESC NULLS LAST, ScheduledArrTime DESC NULLS LAST,
           ActualArrTime DESC NULLS LAST, DepDelay DESC NULLS LAST, ArrDelay DESC NULLS LAST,
           ScheduledElapsedTime DESC NULLS LAST"""

CONFORM_FLIGHT_DUMPS_SQL = f"""
WITH u AS (
  SELECT FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance, ScheduledDepTime, ActualDepTime,
         ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime, landed_at FROM ({CLEAN_FLIGHTS_SQL}) o
  UNION ALL SELECT * FROM ({RECENT_CLEAN_ROWS_SQL}) n)
SELECT * EXCLUDE (landed_at), current_timestamp AS ingestion_ts_utc FROM u
QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest {_LATEST_ORDER}) = 1
"""

# Carrier dimension from one dump with columns (Code, Description).
CLEAN_CARRIERS_SQL_TEMPLATE = """
SELECT carrier_code, carrier_name, current_timestamp AS ingestion_ts_utc
FROM (
  SELECT regexp_replace({code_expr}, '[^A-Z0-9]', '', 'g') AS carrier_code,
         regexp_replace(CASE WHEN trim(name, ' ') IN ('NULL', 'N/A', '') THEN NULL ELSE trim(name, ' ') END,
                        '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g') AS carrier_name
  FROM ({source}) s
)
WHERE length(carrier_code) >= 2
QUALIFY row_number() OVER (PARTITION BY carrier_code
                           ORDER BY length(carrier_name) DESC NULLS LAST, carrier_name ASC NULLS LAST) = 1
"""

CLEAN_CARRIERS_SQL = CLEAN_CARRIERS_SQL_TEMPLATE.format(
    code_expr="code", source="SELECT Code AS code, Description AS name FROM carrier_codes")
CLEAN_CARRIERS_FOLD_CASE_SQL = CLEAN_CARRIERS_SQL_TEMPLATE.format(
    code_expr="upper(code)", source="SELECT Code AS code, Description AS name FROM carrier_codes")
CONFORM_CARRIER_DUMPS_SQL = CLEAN_CARRIERS_SQL_TEMPLATE.format(
    code_expr="code",
    source="SELECT Code AS code, Description AS name FROM carrier_codes "
           "UNION ALL SELECT CarrierCode, CarrierName FROM carrier_names")

CLEAN_PLANES_SQL = """
SELECT TailNum, Manufacturer, Model, AircraftType, YearManufactured, current_timestamp AS ingestion_ts_utc
FROM (
  SELECT upper(trim(tailnum, ' ')) AS TailNum, manufacturer AS Manufacturer, model AS Model, type AS AircraftType,
         TRY_CAST(trunc(TRY_CAST(year AS DOUBLE)) AS INTEGER) AS YearManufactured
  FROM plane_registry
)
WHERE TailNum IS NOT NULL AND TailNum <> '' AND YearManufactured BETWEEN 1900 AND year(current_date)
"""

CLEAN_AIRPORTS_SQL = """
SELECT upper(iata) AS iata, airport, city, state, country, lat AS latitude, long AS longitude
FROM airport_list WHERE iata IS NOT NULL
"""

ENRICH_FLIGHTS_SQL = f"""
WITH f AS ({PUBLISHED_ROWS_SQL}),
     c AS (SELECT trim(carrier_code, ' ') AS k, carrier_name FROM ({CLEAN_CARRIERS_SQL}) x),
     a AS (SELECT trim(iata, ' ') AS k, airport FROM ({CLEAN_AIRPORTS_SQL}) x),
     p AS (SELECT trim(TailNum, ' ') AS k, Manufacturer, Model FROM ({CLEAN_PLANES_SQL}) x)
SELECT f.*, c.carrier_name AS CarrierName, o.airport AS OriginAirportName, d.airport AS DestAirportName,
       p.Manufacturer AS PlaneManufacturer, p.Model AS PlaneModel, current_timestamp AS ingestion_ts_utc
FROM f LEFT JOIN c ON f.Carrier = c.k
       LEFT JOIN a o ON f.Origin = o.k
       LEFT JOIN a d ON f.Dest = d.k
       LEFT JOIN p ON f.TailNum = p.k
"""

BUILD_STAR_SQL = f"""
SELECT 'flights' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({PUBLISHED_ROWS_SQL}) t
UNION ALL SELECT 'carriers', CAST(count(*) AS BIGINT) FROM ({CLEAN_CARRIERS_SQL}) t
UNION ALL SELECT 'planes', CAST(count(*) AS BIGINT) FROM ({CLEAN_PLANES_SQL}) t
UNION ALL SELECT 'airports', CAST(count(*) AS BIGINT) FROM ({CLEAN_AIRPORTS_SQL}) t
UNION ALL SELECT 'flights_enriched', CAST(count(*) AS BIGINT) FROM ({ENRICH_FLIGHTS_SQL}) t
"""

WRITE_PARTITIONED_FLIGHTS_SQL = f"""
SELECT CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month,
       CAST(count(*) AS BIGINT) AS flights
FROM ({PUBLISHED_ROWS_SQL}) p GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def clean_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level cleaning of flight_records (no deduplication)."""
    return clean_flights(raw_table(spark, data_dir, "flight_records"))


def clean_flight_records_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-level cleaning with times that cross midnight placed on the right day."""
    return clean_flights(raw_table(spark, data_dir, "flight_records"), rollover=True)


def stored_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write ``df`` to ``output`` (default: a fresh folder under the output root) and read it back."""
    spark = df.sparkSession
    output = output or run_folder(spark, name)
    write_table(df, output)
    return spark.read.schema(df.schema).parquet(output)


def published_flights(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the published flight fact over flight_records, replacing any previous version, and return it."""
    return stored_table(publish_flights(raw_table(spark, data_dir, "flight_records")), output, "flights")


# Demo row limit for a capped publishing run, applied to clean rows before deduplication.
DEMO_ROW_CAP = 5_000_000


def published_flights_capped(spark: SparkSession, data_dir: str, n: int = DEMO_ROW_CAP) -> DataFrame:
    """Publishing with the demo cap: any ``n`` clean rows, then one row per key."""
    return publish_flights(raw_table(spark, data_dir, "flight_records"), max_rows=n)


def carrier_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the carrier dimension from carrier_codes and return it."""
    return stored_table(clean_carriers(raw_table(spark, data_dir, "carrier_codes")), output, "carriers")


def carrier_dimension_fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier dimension with codes upper-cased before stripping."""
    return clean_carriers(raw_table(spark, data_dir, "carrier_codes"), fold_case=True)


def carrier_dimension_from_dumps(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the carrier dimension pooled from both carrier dumps after conforming their headers."""
    dumps = [raw_table(spark, data_dir, "carrier_codes"), raw_table(spark, data_dir, "carrier_names")]
    return stored_table(clean_carriers(dumps), output, "carriers")


def plane_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the aircraft dimension from plane_registry."""
    return stored_table(clean_planes(raw_table(spark, data_dir, "plane_registry")), output, "planes")


def airport_dimension(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the airport dimension from airport_list and return it."""
    return stored_table(clean_airports(raw_table(spark, data_dir, "airport_list")), output, "airports")


def enriched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published flights joined to the clean dimensions; nothing is stored."""
    return enrich_flights(common.published(spark, data_dir), common.airports(spark, data_dir),
                          common.carriers(spark, data_dir), common.planes(spark, data_dir),
                          broadcast=common.small_dimensions(spark, data_dir))


def enriched_flights(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the gold fact, published flights with carrier, airport and aircraft attributes, and return it."""
    return stored_table(enriched_rows(spark, data_dir), output, "flights_enriched")


def flights_from_both_dumps(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store one published flight table from the old and the recent dump and return it."""
    dumps = [raw_table(spark, data_dir, name) for name in ("flight_records", "flight_dump_recent")]
    return stored_table(conform_flight_dumps(dumps), output, "flights")


def stored_star(spark: SparkSession, data_dir: str, output: str) -> dict[str, DataFrame]:
    """Run the whole flow from the raw tables of a data folder, write the five tables and return them as stored."""
    return build_star(raw_table(spark, data_dir, "flight_records"), raw_table(spark, data_dir, "airport_list"),
                      raw_table(spark, data_dir, "carrier_codes"), raw_table(spark, data_dir, "plane_registry"),
                      output=output, at=_dt.datetime.now(_dt.timezone.utc))


def star_schema_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the whole flow, write the five tables, and report each table's stored row count."""
    tables = stored_star(spark, data_dir, output or run_folder(spark, "star"))
    counts = None
    for name in ("flights", "carriers", "planes", "airports", "flights_enriched"):
        one = tables[name].groupBy().agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def partitioned_flight_counts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store published flights by Year and Month, then count the rows stored in each partition."""
    output = output or run_folder(spark, "flights_by_month")
    flights = common.published(spark, data_dir)
    flights = flights.withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    write_table(flights, output, partition_by=("Year", "Month"))
    stored = spark.read.parquet(output)
    return stored.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("flights"))


__all__ = [
    "CLEAN_FLIGHTS_SQL", "PUBLISHED_ROWS_SQL", "PUBLISHED_COLUMNS",
    "airport_dimension", "carrier_dimension", "carrier_dimension_fold_case",
    "carrier_dimension_from_dumps", "clean_flight_records", "clean_flight_records_rollover",
    "enriched_flights", "flights_from_both_dumps", "partitioned_flight_counts", "plane_dimension",
    "published_flights", "published_flights_capped", "star_schema_tables",
]
