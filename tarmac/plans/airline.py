"""The airline pipelines: raw dumps to a clean star schema.

``clean_flights`` and the dimension cleaners are narrow (no shuffle).
``publish_flights`` adds one shuffle to keep one row per flight business key.
``enrich_flights`` joins the fact to its three dimensions, broadcasting each
dimension only after a bounded count has proven it small.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import (
    clock_on_date,
    collapse_whitespace,
    epoch_date,
    minutes_between,
    normalize_code,
    null_tokens,
    strip_code,
    time_of_day_seconds,
    truncated_int,
)
from tarmac.operators.links import lookup, lookup_roles, lookup_using
from tarmac.operators.quality import (
    cap_rows,
    keep_best,
    latest_per_key,
    reject_values,
    require_length,
    require_range,
    require_values,
)
from tarmac.operators.schema import (
    INGESTION_COLUMN,
    cast_columns,
    date_parts,
    drop_columns,
    ensure_columns,
    first_available,
    rename_columns,
    select_columns,
    stamp_ingestion,
)

# Header aliases of the flight dumps: source name -> published name.
FLIGHT_ALIASES = {
    "UniqueCarrier": "Carrier",
    "FlightNum": "FlightNumber",
    "CRSElapsedTime": "ScheduledElapsedTime",
}
# Raw clock-time columns and the timestamps rebuilt from them.
CLOCK_COLUMNS = (
    ("CRSDepTime", "ScheduledDepTime"),
    ("CRSArrTime", "ScheduledArrTime"),
    ("DepTime", "ActualDepTime"),
    ("ArrTime", "ActualArrTime"),
)
# Columns holding a reported departure delay, in order of preference.
DEP_DELAY_SOURCES = ("DepDelay", "DEP_DELAY")
# Tail numbers that mean "no aircraft", compared after trimming and upper-casing.
TAIL_PLACEHOLDERS = ("", "UNKNOW")
# Codes normalized by trimming spaces and upper-casing.
FLIGHT_CODE_COLUMNS = ("Origin", "Dest", "TailNum", "Carrier")
DATE_PARTS = ("Year", "Month", "DayOfMonth", "DayOfWeek")

FLIGHT_KEY = ("FlightDate", "Carrier", "FlightNumber", "Origin", "Dest")
PUBLISHED_COLUMNS = (
    "FlightDate", "Carrier", "FlightNumber", "TailNum", "Origin", "Dest", "Distance",
    "ScheduledDepTime", "ActualDepTime", "ScheduledArrTime", "ActualArrTime",
    "DepDelay", "ArrDelay", "ScheduledElapsedTime",
)

# Header aliases of the carrier dumps: source name -> canonical name.
CARRIER_ALIASES = {
    "Code": "carrier_code", "CARRIER": "carrier_code", "carrier": "carrier_code", "CarrierCode": "carrier_code",
    "Description": "carrier_name", "CARRIER_NAME": "carrier_name", "name": "carrier_name",
    "CarrierName": "carrier_name",
}
# Header aliases of the aircraft registry: source name -> canonical name.
PLANE_ALIASES = {
    "tailnum": "TailNum",
    "manufacturer": "Manufacturer",
    "model": "Model",
    "year": "YearManufactured",
    "type": "AircraftType",
}
PLANE_COLUMNS = ("TailNum", "Manufacturer", "Model", "AircraftType", "YearManufactured")
AIRPORT_INPUT_COLUMNS = ("iata", "airport", "city", "state", "country", "lat", "long")
AIRPORT_ALIASES = {"lat": "latitude", "long": "longitude"}
FIRST_BUILD_YEAR = 1900

ENRICHED_COLUMNS = ("CarrierName", "OriginAirportName", "DestAirportName", "PlaneManufacturer", "PlaneModel")


# ----------------------------------------------------------------------------------------------
# Flights
# ----------------------------------------------------------------------------------------------

def _nearest_day(diff_seconds: Column) -> Column:
    """Day offset in {-1, 0, 1} putting a clock time nearest its reference; ties go earlier."""
    day = 86_400
    m1, z0, p1 = F.abs(diff_seconds - day), F.abs(diff_seconds), F.abs(diff_seconds + day)
    return (F.when(diff_seconds.isNull(), F.lit(None).cast("int"))
            .when((m1 <= z0) & (m1 <= p1), -1).when(z0 <= p1, 0).otherwise(1))


def rebuild_times(df: DataFrame, date_col: str = "FlightDate", rollover: bool = False) -> DataFrame:
    """Put each raw clock time on the flight date as a ``timestamp_ntz``.

    CRSDepTime, CRSArrTime, DepTime and ArrTime become ScheduledDepTime,
    ScheduledArrTime, ActualDepTime and ActualArrTime. Only the value's UTC
    time of day in whole seconds is used. Null stays null; an absent source
    gives a null column.

    Without ``rollover`` all four land on the flight date, so an overnight
    arrival precedes its departure. With ``rollover`` a scheduled arrival
    earlier than the scheduled departure moves to the next day, and each actual
    time goes to the day before, of or after its schedule's own day that puts it
    nearest its schedule (the earlier day at exactly 12 hours). So an arrival can
    fall two days after the flight date.
    """
    secs = {new: (time_of_day_seconds(raw) if raw in df.columns else F.lit(None).cast("int"))
            for raw, new in CLOCK_COLUMNS}
    date = F.col(date_col)
    if not rollover:
        return df.withColumns({new: clock_on_date(date, secs[new]) for _, new in CLOCK_COLUMNS})
    s_dep, s_arr = secs["ScheduledDepTime"], secs["ScheduledArrTime"]
    arr_offset = F.when(s_arr < s_dep, 1).otherwise(0)
    dep_offset = F.coalesce(_nearest_day(secs["ActualDepTime"] - s_dep), F.lit(0))
    act_arr_offset = arr_offset + F.coalesce(_nearest_day(secs["ActualArrTime"] - s_arr), F.lit(0))
    return df.withColumns({
        "ScheduledDepTime": clock_on_date(date, s_dep),
        "ScheduledArrTime": clock_on_date(date, s_arr, arr_offset),
        "ActualDepTime": clock_on_date(date, secs["ActualDepTime"], dep_offset),
        "ActualArrTime": clock_on_date(date, secs["ActualArrTime"], act_arr_offset),
    })


def clean_flights(raw: DataFrame, date_col: str | None = None, rollover: bool = False,
                  dep_delay_sources: Sequence[str] = DEP_DELAY_SOURCES,
                  tail_placeholders: Sequence[str] = TAIL_PLACEHOLDERS) -> DataFrame:
    """Row-level cleaning of a raw flight dump; one output row per kept input row.

    * FlightDate: UTC date of the date column (the first column unless
      ``date_col`` names another), read as Unix microseconds; plus Year,
      Month, DayOfMonth and DayOfWeek (Sunday is 1).
    * The four clock times are rebuilt on the flight date (``rebuild_times``).
    * ArrDelay: numeric text truncated toward zero, else null.
    * DepDelay: taken from the first of ``dep_delay_sources`` the header has
      (a null there stays null), else the signed minutes from the scheduled to
      the actual departure, truncated toward zero.
    * UniqueCarrier, FlightNum, CRSElapsedTime are renamed to Carrier,
      FlightNumber, ScheduledElapsedTime; Carrier, Origin, Dest and TailNum are
      trimmed of spaces and upper-cased.
    * Rows without FlightDate, ScheduledDepTime or TailNum, or whose TailNum is
      a placeholder ('' or 'UNKNOW'; 'UNKNOWN' stays), are dropped.

    Other columns pass through unchanged. Narrow: no shuffle.
    """
    if not raw.columns:
        raise ValueError("flight dump has no columns")
    date_col = date_col or raw.columns[0]
    if date_col not in raw.columns:
        raise ValueError(f"missing flight date column: {date_col}")
    if "TailNum" not in raw.columns:
        raise ValueError("missing required column: TailNum")
    df = raw.withColumn("FlightDate", epoch_date(date_col))
    df = date_parts(df, "FlightDate", DATE_PARTS)
    df = rebuild_times(df, "FlightDate", rollover=rollover)
    if "ArrDelay" in df.columns:
        df = df.withColumn("ArrDelay", truncated_int("ArrDelay"))
    df = first_available(df, "DepDelay", dep_delay_sources,
                         lambda _: minutes_between("ScheduledDepTime", "ActualDepTime"))
    df = rename_columns(df, FLIGHT_ALIASES)
    df = df.withColumns({c: normalize_code(c) for c in FLIGHT_CODE_COLUMNS if c in df.columns})
    return reject_values(require_values(df, ["FlightDate", "ScheduledDepTime"]), "TailNum", tail_placeholders)


def reject_reason(raw: DataFrame, date_col: str | None = None,
                  tail_placeholders: Sequence[str] = TAIL_PLACEHOLDERS) -> Column:
    """Why ``clean_flights`` drops a raw row, from the raw columns; null when the row is kept.

    The first rule that applies: 'null_date' (date column null),
    'null_scheduled_departure' (CRSDepTime null or absent), 'missing_tail'
    (TailNum null, or a placeholder once trimmed and upper-cased).
    """
    date_col = date_col or raw.columns[0]
    sched = F.col("CRSDepTime") if "CRSDepTime" in raw.columns else F.lit(None)
    tail = normalize_code("TailNum")
    return (F.when(F.col(date_col).isNull(), F.lit("null_date"))
            .when(sched.isNull(), F.lit("null_scheduled_departure"))
            .when(tail.isNull() | tail.isin(list(tail_placeholders)), F.lit("missing_tail")))


def _check_key(df: DataFrame) -> None:
    absent = [c for c in FLIGHT_KEY if c not in df.columns]
    if absent:
        raise ValueError(f"missing flight key column(s): {', '.join(absent)}")


def published_projection(clean: DataFrame, keep_landed: bool = True) -> DataFrame:
    """Published columns of clean flight rows (absent optional ones skipped), plus landed_at."""
    _check_key(clean)
    cols = [c for c in PUBLISHED_COLUMNS if c in clean.columns]
    if keep_landed and "landed_at" in clean.columns:
        cols.append("landed_at")
    return clean.select(*cols)


def latest_flights(rows: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """One row per flight key (nulls equal): the latest landed_at wins, taken whole.

    ``key`` may name further columns that the flight key determines, where
    rows are already gathered by them.
    """
    order = "landed_at" if "landed_at" in rows.columns else None
    return latest_per_key(rows, list(key), order)


def publish_clean_flights(clean: DataFrame, max_rows: int | None = None,
                          at: _dt.datetime | None = None) -> DataFrame:
    """Publish already-cleaned flight rows: optional cap, projection, one row per key, stamp."""
    rows = published_projection(cap_rows(clean, max_rows))
    return stamp_ingestion(drop_columns(latest_flights(rows), ["landed_at"]), at)


def publish_flights(raw: DataFrame, max_rows: int | None = None, at: _dt.datetime | None = None,
                    date_col: str | None = None) -> DataFrame:
    """The clean flight fact: ``clean_flights``, then one row per flight business key.

    Key (FlightDate, Carrier, FlightNumber, Origin, Dest), nulls equal; the
    row with the latest landed_at survives whole. ``max_rows`` caps the clean
    rows before deduplication (unordered, as a demo limit); None keeps all.
    Stamped with ``ingestion_ts_utc`` (``at`` or the query's start).
    """
    return publish_clean_flights(clean_flights(raw, date_col=date_col), max_rows=max_rows, at=at)


def conform_flight_dumps(dumps: Sequence[DataFrame], at: _dt.datetime | None = None) -> DataFrame:
    """One published table from several flight dumps with drifting headers.

    Each dump is cleaned on its own (its first column is its date, its delay
    columns are found from its header), projected to the published columns,
    and the union is deduplicated by flight key with the latest landed_at
    winning.
    """
    rows = None
    for dump in dumps:
        part = published_projection(clean_flights(dump))
        part = ensure_columns(part, {"ArrDelay": "int", "DepDelay": "int", "Distance": "int",
                                     "ScheduledElapsedTime": "int"})
        part = part.select(*[c for c in PUBLISHED_COLUMNS] + (["landed_at"] if "landed_at" in part.columns else []))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return stamp_ingestion(drop_columns(latest_flights(rows), ["landed_at"]), at)


# ----------------------------------------------------------------------------------------------
# Dimensions
# ----------------------------------------------------------------------------------------------

def conform_carriers(raw: DataFrame) -> DataFrame:
    """Map a carrier dump's header aliases to (carrier_code, carrier_name), adding absent ones as nulls."""
    df = rename_columns(raw, CARRIER_ALIASES)
    df = ensure_columns(df, {"carrier_code": "string", "carrier_name": "string"})
    return df.select("carrier_code", "carrier_name")


def clean_carriers(raw: DataFrame | Sequence[DataFrame], fold_case: bool = False,
                   at: _dt.datetime | None = None) -> DataFrame:
    """The carrier dimension: one row per strict code with its most descriptive name.

    Codes keep only A-Z and 0-9 (case-sensitive unless ``fold_case``); codes
    null or shorter than 2 go. Names are trimmed of spaces, nulled when exactly
    'NULL', 'N/A' or '', and whitespace runs collapse to one space. Per code
    the longest name wins, ties by name in code-point order, a null only when
    the code has no other. Several dumps may be given; they are conformed and
    pooled first.
    """
    dumps = [raw] if isinstance(raw, DataFrame) else list(raw)
    pooled = None
    for dump in dumps:
        part = conform_carriers(dump)
        pooled = part if pooled is None else pooled.unionByName(part)
    df = pooled.select(
        strip_code("carrier_code", fold_case=fold_case).alias("carrier_code"),
        collapse_whitespace(null_tokens(F.trim(F.col("carrier_name")))).alias("carrier_name"),
    )
    df = require_length(df, "carrier_code", 2)
    df = keep_best(df, ["carrier_code"], [F.length("carrier_name").desc_nulls_last(),
                                          F.col("carrier_name").asc_nulls_last()])
    return stamp_ingestion(df.select("carrier_code", "carrier_name"), at)


def clean_planes(raw: DataFrame, as_of: _dt.date | None = None, at: _dt.datetime | None = None,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The aircraft dimension: normalized tail key, validated build year, display attributes.

    TailNum is trimmed and upper-cased; null or '' rows go. When the registry
    has a year column, YearManufactured is it read as a number (truncated) and
    rows outside 1900 to the year of ``as_of`` (default today) go, null years
    included; without one there is no year filter and no YearManufactured.
    Repeated tails stay. Columns named in ``keep`` are passed on unchanged.
    """
    df = rename_columns(raw, PLANE_ALIASES)
    if "TailNum" not in df.columns:
        raise ValueError("missing required column: tailnum")
    df = df.withColumn("TailNum", normalize_code("TailNum"))
    df = reject_values(df, "TailNum", [""])
    if "YearManufactured" in df.columns:
        last_year = F.year(F.current_date()) if as_of is None else F.lit(as_of.year)
        df = cast_columns(df, {"YearManufactured": "int"})
        df = require_range(df, "YearManufactured", F.lit(FIRST_BUILD_YEAR), last_year)
    return stamp_ingestion(select_columns(df, [*PLANE_COLUMNS, *keep]), at)


def clean_airports(raw: DataFrame) -> DataFrame:
    """The airport dimension: rows with a code, code upper-cased (not trimmed), map attributes.

    Nothing is deduplicated; no stamp. Fails naming any absent input column.
    """
    df = select_columns(raw, AIRPORT_INPUT_COLUMNS, strict=True)
    df = df.where(F.col("iata").isNotNull()).withColumn("iata", F.upper("iata"))
    return rename_columns(df, AIRPORT_ALIASES)


# ----------------------------------------------------------------------------------------------
# Enrichment and the whole flow
# ----------------------------------------------------------------------------------------------

def enrich_flights(flights: DataFrame, airports: DataFrame, carriers: DataFrame, planes: DataFrame,
                   at: _dt.datetime | None = None,
                   broadcast: bool | str | Mapping[str, bool | str] = "auto") -> DataFrame:
    """The gold fact: each published flight with carrier, airport and aircraft attributes.

    Left joins on space-trimmed dimension keys: CarrierName by Carrier,
    OriginAirportName and DestAirportName by Origin and Dest, PlaneManufacturer
    and PlaneModel by TailNum. Missing matches give nulls; a repeated
    dimension key repeats the flight. Restamped. ``broadcast`` is one choice for
    all dimensions or one each for "airports", "carriers" and "planes".
    """
    if not isinstance(broadcast, Mapping):
        broadcast = dict.fromkeys(("airports", "carriers", "planes"), broadcast)
    fact = drop_columns(flights, [INGESTION_COLUMN, "last_updated_ts_utc", *DATE_PARTS])
    fact_cols = fact.columns
    carriers = ensure_columns(carriers, {"carrier_code": "string", "carrier_name": "string"})
    planes = ensure_columns(planes, {"Manufacturer": "string", "Model": "string"})
    fact = lookup(fact, carriers, "Carrier", "carrier_code", {"carrier_name": "CarrierName"},
                  broadcast["carriers"])
    fact = lookup_roles(fact, airports, "iata", [("Origin", {"airport": "OriginAirportName"}),
                                                 ("Dest", {"airport": "DestAirportName"})],
                        broadcast["airports"])
    fact = lookup_using(fact, planes, "TailNum", {"Manufacturer": "PlaneManufacturer", "Model": "PlaneModel"},
                        broadcast["planes"])
    return stamp_ingestion(fact.select(*fact_cols, *ENRICHED_COLUMNS), at)


STAR_TABLES = ("flights", "carriers", "planes", "airports", "flights_enriched")


def build_star(raw_flights: DataFrame, raw_airports: DataFrame, raw_carriers: DataFrame, raw_planes: DataFrame,
               output: str | None = None, at: _dt.datetime | None = None,
               as_of: _dt.date | None = None) -> dict[str, DataFrame]:
    """Raw to clean to enriched, with one stamp instant shared by every stamped table.

    Without ``output`` the five tables are returned as lazy DataFrames. With
    ``output`` each clean table is written under ``output/<name>`` (replacing
    any previous version), enrichment reads the clean tables just written, and
    the returned DataFrames read the stored tables.
    """
    at = at or _dt.datetime.now(_dt.timezone.utc)
    spark = raw_flights.sparkSession
    tables = {
        "flights": publish_flights(raw_flights, at=at),
        "carriers": clean_carriers(raw_carriers, at=at),
        "planes": clean_planes(raw_planes, as_of=as_of, at=at),
        "airports": clean_airports(raw_airports),
    }
    if output is None:
        tables["flights_enriched"] = enrich_flights(tables["flights"], tables["airports"], tables["carriers"],
                                                    tables["planes"], at=at)
        return tables
    root = output.rstrip("/")
    stored: dict[str, DataFrame] = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")
    enriched = enrich_flights(stored["flights"], stored["airports"], stored["carriers"], stored["planes"], at=at)
    enriched.write.mode("overwrite").parquet(f"{root}/flights_enriched")
    stored["flights_enriched"] = spark.read.parquet(f"{root}/flights_enriched")
    return stored
