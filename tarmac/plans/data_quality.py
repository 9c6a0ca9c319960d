"""Data-quality jobs: rejected rows, repeated keys, links and where they dangle, late landings, column profiles.

Most of them aggregate map-side before shuffling. Repeated flights are found by
bringing each key's rows together once; such a group may outgrow memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import DAY_MICROS, epoch_date
from tarmac.operators.links import maybe_broadcast
from tarmac.operators.schema import drop_columns
from tarmac.plans import common
from tarmac.plans.airline import (
    CLOCK_COLUMNS,
    DATE_PARTS,
    FLIGHT_KEY,
    clean_flights,
    latest_flights,
    published_projection,
    reject_reason,
)
from tarmac.plans.star import (
    CLEAN_AIRPORTS_SQL,
    CLEAN_CARRIERS_SQL,
    CLEAN_FLIGHTS_SQL,
    CLEAN_PLANES_SQL,
    published_sql,
    stored_table,
)
from tarmac.session import run_folder
from tarmac.sources.io import RAW_TABLES, raw_table, write_table

_KEY_SQL = ", ".join(FLIGHT_KEY)

# Reasons a raw flight row may get, in the order the quality report lists them.
QUALITY_REASONS = ("null_date", "null_scheduled_departure", "missing_tail", "published", "repeated_key")

_REASON_SQL = """CASE WHEN Year_Month_Day_Micros IS NULL THEN 'null_date'
     WHEN CRSDepTime IS NULL THEN 'null_scheduled_departure'
     WHEN TailNum IS NULL OR upper(trim(TailNum, ' ')) IN ('', 'UNKNOW') THEN 'missing_tail' END"""

FLIGHT_QUALITY_REPORT_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL}),
  k AS (SELECT count(*) AS n FROM c GROUP BY FlightDate, Carrier, FlightNumber, Origin, Dest),
  counts AS (
    SELECT reason, count(*) AS rows FROM (SELECT {_REASON_SQL} AS reason FROM flight_records) WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'published', count(*) FROM k
    UNION ALL SELECT 'repeated_key', coalesce(sum(n - 1), 0) FROM k),
  reasons AS (SELECT * FROM (VALUES ('null_date'), ('null_scheduled_departure'), ('missing_tail'), ('published'),
                                    ('repeated_key')) t(reason))
SELECT r.reason, CAST(coalesce(sum(c.rows), 0) AS BIGINT) AS rows FROM reasons r LEFT JOIN counts c USING (reason)
GROUP BY r.reason
"""


def flight_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw flight rows each cleaning rule removed, how many were published, how many repeated a key.

    Five rows, zeros included; they sum to the raw row count.
    """
    raw = raw_table(spark, data_dir, "flight_records")
    rejected = raw.select(reject_reason(raw).alias("reason")).where(F.col("reason").isNotNull()) \
        .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    per_key = clean_flights(raw).groupBy(*FLIGHT_KEY).agg(F.count(F.lit(1)).alias("n"))
    kept = per_key.agg(F.count(F.lit(1)).alias("published"), F.coalesce(F.sum(F.col("n") - 1), F.lit(0))
                       .alias("repeated_key")) \
        .selectExpr("stack(2, 'published', published, 'repeated_key', repeated_key) AS (reason, rows)")
    counts = rejected.unionByName(kept.select("reason", F.col("rows").cast("bigint")))
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(QUALITY_REASONS)], "reason string, pos int")
    out = reasons.join(F.broadcast(counts), "reason", "left") \
        .groupBy("reason", "pos").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
    return out.orderBy("pos").select("reason", "rows")


QUARANTINE_REJECTED_FLIGHTS_SQL = f"""
SELECT * FROM (SELECT *, {_REASON_SQL} AS reject_reason FROM flight_records) WHERE reject_reason IS NOT NULL
"""


def rejected_flight_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the cleaning drops, unchanged, with ``reject_reason``."""
    return raw.withColumn("reject_reason", reject_reason(raw)).where(F.col("reject_reason").isNotNull())


def quarantine_rejected_flights(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write rejected raw rows to a quarantine table beside the clean flights, and return them.

    ``output`` receives two tables, ``flights`` and ``quarantine``; both come
    from the same raw input, so together they account for every raw row.
    """
    output = output or run_folder(spark, "quarantine")
    raw = raw_table(spark, data_dir, "flight_records")
    write_table(clean_flights(raw), f"{output}/flights")
    write_table(rejected_flight_rows(raw), f"{output}/quarantine")
    return spark.read.parquet(f"{output}/quarantine")


DUPLICATE_FLIGHT_KEYS_SQL = f"""
WITH c AS ({CLEAN_FLIGHTS_SQL})
SELECT FlightDate, Carrier, FlightNumber, Origin, Dest, count(*) AS rows, count(DISTINCT c) AS versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM c GROUP BY FlightDate, Carrier, FlightNumber, Origin, Dest HAVING count(*) >= 2
"""


def repeated_key_versions(rows: DataFrame, keys: list[str], landed: str | None = None) -> DataFrame:
    """Per key held by two or more rows: rows, distinct versions (whole-row), first and last landing.

    Rows are brought together by key once. Those whose key comes once, as a
    rule most of them, go there and then; only the others are grouped, first into
    versions and then by key.
    """
    held = rows.repartition(*keys).withColumn("__held", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    versions = held.where("__held >= 2").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    aggs = [F.sum("__n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")]
    if landed:
        aggs += [F.min(landed).alias("first_landed"), F.max(landed).alias("last_landed")]
    return versions.groupBy(*keys).agg(*aggs).where(F.col("rows") >= 2)


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight keys that arrive more than once among clean rows, with versions and landing span.

    Date parts and rebuilt times follow from the flight date and the raw clock
    times, which clean rows keep; so versions are told apart without them.
    """
    clean = common.clean_flight_rows(spark, data_dir)
    clean = drop_columns(clean, [*DATE_PARTS, *(new for raw, new in CLOCK_COLUMNS if raw in clean.columns)])
    return repeated_key_versions(clean, list(FLIGHT_KEY), "landed_at")


DIMENSION_ORPHANS_SQL = f"""
WITH p AS (SELECT FlightDate, Carrier, Origin, Dest, TailNum FROM ({CLEAN_FLIGHTS_SQL}) c
           QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest ORDER BY landed_at DESC) = 1),
  v AS (SELECT 'carrier' AS link, Carrier AS value FROM p UNION ALL SELECT 'origin', Origin FROM p
        UNION ALL SELECT 'dest', Dest FROM p UNION ALL SELECT 'tail', TailNum FROM p),
  d AS (SELECT 'carrier' AS link, carrier_code AS value FROM ({CLEAN_CARRIERS_SQL}) x
        UNION SELECT 'origin', trim(iata, ' ') FROM ({CLEAN_AIRPORTS_SQL}) x
        UNION SELECT 'dest', trim(iata, ' ') FROM ({CLEAN_AIRPORTS_SQL}) x
        UNION SELECT 'tail', trim(TailNum, ' ') FROM ({CLEAN_PLANES_SQL}) x),
  links AS (SELECT * FROM (VALUES ('carrier', 1), ('origin', 2), ('dest', 3), ('tail', 4)) t(link, pos))
SELECT l.link,
       count(*) FILTER (WHERE v.value IS NOT NULL AND d.value IS NULL) AS orphan_flights,
       count(DISTINCT CASE WHEN v.value IS NOT NULL AND d.value IS NULL THEN v.value END) AS orphan_values,
       count(*) FILTER (WHERE v.value IS NULL AND v.link IS NOT NULL) AS null_flights
FROM links l LEFT JOIN v ON v.link = l.link LEFT JOIN (SELECT DISTINCT * FROM d) d ON d.link = v.link AND d.value = v.value
GROUP BY l.link
"""


# Where a flight's links lead: the name of each link and the column that holds it.
LINKS = {"carrier": "Carrier", "origin": "Origin", "dest": "Dest", "tail": "TailNum"}


def link_targets(carriers: DataFrame, airports: DataFrame, planes: DataFrame) -> DataFrame:
    """Every object of the clean dimensions that a flight can be linked to, once: (link, value)."""
    airports = airports.select(F.trim("iata").alias("value"))
    return (carriers.select(F.lit("carrier").alias("link"), F.col("carrier_code").alias("value"))
            .unionByName(airports.select(F.lit("origin").alias("link"), "value"))
            .unionByName(airports.select(F.lit("dest").alias("link"), "value"))
            .unionByName(planes.select(F.lit("tail").alias("link"), F.trim("TailNum").alias("value")))
            .where(F.col("value").isNotNull()).distinct())


def _raw_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link targets of a data folder, broadcast if its dimensions are small."""
    targets = link_targets(common.carriers(spark, data_dir), common.airports(spark, data_dir), common.planes(spark, data_dir))
    return maybe_broadcast(targets, common.dimension_fits_broadcast(
        spark, data_dir, "carrier_codes", "airport_list", "airport_list", "plane_registry"))


def link_values(flights: DataFrame, *keep: str) -> DataFrame:
    """The four links of each flight as rows (link, value), with the columns ``keep``."""
    pairs = ", ".join(f"'{link}', {column}" for link, column in LINKS.items())
    return flights.selectExpr(*keep, f"stack({len(LINKS)}, {pairs}) AS (link, value)")


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link (carrier, origin, dest, tail): flights pointing at no dimension row, such values, null links."""
    return link_orphans(common.published_rows(spark, data_dir, ("TailNum",)), _raw_link_targets(spark, data_dir))


def link_orphans(flights: DataFrame, targets: DataFrame) -> DataFrame:
    """Per link of published flights: flights whose value is not among the targets, such values, and null links.

    One pass over the fact: the four link columns are stacked and reduced to
    one row per (link, value) before the join with the dimension keys.
    """
    values = link_values(flights).groupBy("link", "value").agg(F.count(F.lit(1)).alias("n"))
    joined = values.join(targets.withColumn("known", F.lit(True)), ["link", "value"], "left")
    orphan = F.col("value").isNotNull() & F.col("known").isNull()
    out = joined.groupBy("link").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_flights"),
        F.count(F.when(orphan, F.col("value"))).alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_flights"))
    links = flights.sparkSession.createDataFrame([(link, pos) for pos, link in enumerate(LINKS)], "link string, pos int")
    full = links.join(F.broadcast(out), "link", "left")
    return full.orderBy("pos").select(
        "link", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("orphan_flights", "orphan_values", "null_flights")])


PUBLISH_OBJECT_LINKS_SQL = f"""
WITH p AS ({published_sql('TailNum')}),
  c AS (SELECT DISTINCT carrier_code AS k FROM ({CLEAN_CARRIERS_SQL}) x),
  a AS (SELECT DISTINCT trim(iata, ' ') AS k FROM ({CLEAN_AIRPORTS_SQL}) x),
  t AS (SELECT DISTINCT trim(TailNum, ' ') AS k FROM ({CLEAN_PLANES_SQL}) x)
SELECT {_KEY_SQL}, 'carrier' AS link, k AS target_key FROM p JOIN c ON Carrier = k
UNION ALL SELECT {_KEY_SQL}, 'origin', k FROM p JOIN a ON Origin = k
UNION ALL SELECT {_KEY_SQL}, 'dest', k FROM p JOIN a ON Dest = k
UNION ALL SELECT {_KEY_SQL}, 'tail', k FROM p JOIN t ON TailNum = k
"""


def object_links(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store every link from a published flight to an existing carrier, airport or aircraft, and return them.

    Up to four rows per flight. Links that lead nowhere are those that
    ``dimension_orphans`` counts.
    """
    flights = common.published_rows(spark, data_dir, ("TailNum",))
    links = link_values(flights, *FLIGHT_KEY).join(_raw_link_targets(spark, data_dir), ["link", "value"])
    return stored_table(links.select(*FLIGHT_KEY, "link", F.col("value").alias("target_key")), output, "object_links")


DIMENSION_KEY_CONFLICTS_SQL = f"""
WITH a AS (SELECT trim(iata, ' ') AS k, * FROM ({CLEAN_AIRPORTS_SQL}) x),
  p AS (SELECT trim(TailNum, ' ') AS k, * EXCLUDE (ingestion_ts_utc) FROM ({CLEAN_PLANES_SQL}) x)
SELECT 'airports' AS dimension, k AS key_value, count(*) AS rows, count(DISTINCT a) AS versions
FROM a WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2
UNION ALL
SELECT 'planes', k, count(*), count(DISTINCT p) FROM p WHERE k IS NOT NULL GROUP BY k HAVING count(*) >= 2
"""


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes and tail numbers held by several clean dimension rows, with distinct versions."""
    ap = common.airports(spark, data_dir)
    ap = ap.withColumn("__key", F.trim("iata"))
    pl = common.planes(spark, data_dir).drop("ingestion_ts_utc")
    pl = pl.withColumn("__key", F.trim("TailNum"))
    a = repeated_key_versions(ap, ["__key"]).select(F.lit("airports").alias("dimension"),
                                                    F.col("__key").alias("key_value"), "rows", "versions")
    p = repeated_key_versions(pl, ["__key"]).select(F.lit("planes").alias("dimension"),
                                                    F.col("__key").alias("key_value"), "rows", "versions")
    return a.unionByName(p)


LATE_LANDING_REPORT_SQL = """
WITH r AS (
  SELECT (Year_Month_Day_Micros - ((Year_Month_Day_Micros % 86400000000 + 86400000000) % 86400000000)) AS day_us,
         epoch_us(landed_at) AS landed_us
  FROM flight_records WHERE Year_Month_Day_Micros IS NOT NULL),
  l AS (SELECT CAST(DATE '1970-01-01' + CAST(day_us // 86400000000 AS INTEGER) AS DATE) AS d, landed_us - day_us AS lag FROM r)
SELECT CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month, count(*) AS rows,
       count(*) FILTER (WHERE lag > 7 * 86400000000) AS late_rows,
       CAST(trunc(max(lag) / 86400000000) AS INTEGER) AS max_lag_days
FROM l GROUP BY 1, 2
"""


def landing_lag_micros(date_micros: F.Column, landed_at: F.Column) -> F.Column:
    """Microseconds from UTC midnight of the flight date to the landing instant."""
    day_start = date_micros - F.pmod(date_micros, F.lit(DAY_MICROS))
    return F.unix_micros(landed_at) - day_start


def whole_days(micros: F.Column) -> F.Column:
    """Whole days in a microsecond span, truncated toward zero."""
    return ((micros - micros % DAY_MICROS) / DAY_MICROS).cast("int")


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight month: raw rows, rows landing more than seven days after the flight date, worst lag."""
    raw = raw_table(spark, data_dir, "flight_records")
    first = F.col(raw.columns[0])
    rows = raw.where(first.isNotNull()).select(
        epoch_date(first).alias("d"), landing_lag_micros(first, F.col("landed_at")).alias("lag"))
    out = rows.groupBy(F.year("d").alias("Year"), F.month("d").alias("Month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > 7 * DAY_MICROS).alias("late_rows"),
        F.max("lag").alias("max_lag"))
    return out.select("Year", "Month", "rows", "late_rows", whole_days(F.col("max_lag")).alias("max_lag_days"))


_RECONCILED = ("TailNum", "ActualDepTime", "ActualArrTime", "DepDelay", "ArrDelay")
_FLAGS = ("tail_differs", "dep_time_differs", "arr_time_differs", "dep_delay_differs", "arr_delay_differs")

DUMP_RECONCILIATION_SQL = f"""
WITH o AS ({CLEAN_FLIGHTS_SQL}),
  n_raw AS (SELECT FlightDateMicros AS Year_Month_Day_Micros, Carrier AS UniqueCarrier, FlightNum, Origin, Dest, TailNum,
                   CRSDepTime, DepTime, CRSArrTime, ArrTime, CAST(ArrDelay AS VARCHAR) AS ArrDelay, CRSElapsedTime,
                   Distance, landed_at, TRY_CAST(trunc(TRY_CAST(DEP_DELAY AS DOUBLE)) AS INTEGER) AS dd
            FROM flight_dump_recent),
  op AS (SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest
         ORDER BY landed_at DESC NULLS LAST, TailNum DESC NULLS LAST, Distance DESC NULLS LAST,
           ScheduledDepTime DESC NULLS LAST, ActualDepTime DESC NULLS LAST, ScheduledArrTime DESC NULLS LAST,
           ActualArrTime DESC NULLS LAST, DepDelay DESC NULLS LAST, ArrDelay DESC NULLS LAST,
           ScheduledElapsedTime DESC NULLS LAST) = 1),
  nc AS (SELECT CAST(DATE '1970-01-01' + CAST((Year_Month_Day_Micros - ((Year_Month_Day_Micros % 86400000000 + 86400000000) % 86400000000)) // 86400000000 AS INTEGER) AS DATE) AS FlightDate,
                upper(trim(UniqueCarrier, ' ')) AS Carrier, FlightNum AS FlightNumber, upper(trim(Origin, ' ')) AS Origin,
                upper(trim(Dest, ' ')) AS Dest, upper(trim(TailNum, ' ')) AS TailNum, Distance,
                CRSDepTime, DepTime, ArrTime, CRSArrTime, dd AS DepDelay, TRY_CAST(ArrDelay AS INTEGER) AS ArrDelay,
                CRSElapsedTime AS ScheduledElapsedTime, landed_at FROM n_raw),
  nt AS (SELECT *,
           CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSDepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledDepTime,
           CAST(FlightDate AS TIMESTAMP) + to_seconds(((CRSArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ScheduledArrTime,
           CAST(FlightDate AS TIMESTAMP) + to_seconds(((DepTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualDepTime,
           CAST(FlightDate AS TIMESTAMP) + to_seconds(((ArrTime % 86400000000 + 86400000000) % 86400000000) // 1000000) AS ActualArrTime
         FROM nc WHERE FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL AND TailNum IS NOT NULL AND TailNum NOT IN ('', 'UNKNOW')),
  np AS (SELECT * FROM nt QUALIFY row_number() OVER (PARTITION BY FlightDate, Carrier, FlightNumber, Origin, Dest
         ORDER BY landed_at DESC NULLS LAST, TailNum DESC NULLS LAST, Distance DESC NULLS LAST,
           ScheduledDepTime DESC NULLS LAST, ActualDepTime DESC NULLS LAST, ScheduledArrTime DESC NULLS LAST,
           ActualArrTime DESC NULLS LAST, DepDelay DESC NULLS LAST, ArrDelay DESC NULLS LAST,
           ScheduledElapsedTime DESC NULLS LAST) = 1),
  j AS (SELECT op.FlightDate, op.Carrier, op.FlightNumber, op.Origin, op.Dest,
               op.TailNum IS DISTINCT FROM np.TailNum AS tail_differs,
               op.ActualDepTime IS DISTINCT FROM np.ActualDepTime AS dep_time_differs,
               op.ActualArrTime IS DISTINCT FROM np.ActualArrTime AS arr_time_differs,
               op.DepDelay IS DISTINCT FROM np.DepDelay AS dep_delay_differs,
               op.ArrDelay IS DISTINCT FROM np.ArrDelay AS arr_delay_differs
        FROM op JOIN np ON op.FlightDate IS NOT DISTINCT FROM np.FlightDate AND op.Carrier IS NOT DISTINCT FROM np.Carrier
          AND op.FlightNumber IS NOT DISTINCT FROM np.FlightNumber AND op.Origin IS NOT DISTINCT FROM np.Origin
          AND op.Dest IS NOT DISTINCT FROM np.Dest)
SELECT *, CAST(tail_differs AS INTEGER) + CAST(dep_time_differs AS INTEGER) + CAST(arr_time_differs AS INTEGER)
          + CAST(dep_delay_differs AS INTEGER) + CAST(arr_delay_differs AS INTEGER) AS fields_differing
FROM j
"""


def dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights both dumps report (after publishing each), with the fields on which they disagree.

    The two published sides are joined on the null-safe flight key; both are
    already unique per key, so the join is one-to-one.
    """
    old = latest_flights(published_projection(clean_flights(raw_table(spark, data_dir, "flight_records"))))
    new = latest_flights(published_projection(clean_flights(raw_table(spark, data_dir, "flight_dump_recent"))))
    new = new.select(*[F.col(c).alias(f"n_{c}") for c in FLIGHT_KEY + _RECONCILED])
    cond = None
    for k in FLIGHT_KEY:
        c = old[k].eqNullSafe(new[f"n_{k}"])
        cond = c if cond is None else cond & c
    joined = old.join(new, cond, "inner")
    flags = [(~F.col(c).eqNullSafe(F.col(f"n_{c}"))).alias(flag) for c, flag in zip(_RECONCILED, _FLAGS)]
    out = joined.select(*FLIGHT_KEY, *flags)
    total = sum((F.col(f).cast("int") for f in _FLAGS), F.lit(0))
    return out.withColumn("fields_differing", total)


def _profile_sql(table: str, columns: dict[str, bool]) -> str:
    """The profile of one raw table; ``columns`` tells for each column whether it holds text."""
    return "\nUNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count("{c}") AS nulls,
       count(DISTINCT "{c}") AS distinct_values,
       {f"""count(*) FILTER (WHERE trim("{c}", ' ') = '')""" if text else "CAST(NULL AS BIGINT)"} AS blank,
       {f"""count(*) FILTER (WHERE trim("{c}", ' ') <> '' AND trim("{c}", ' ') <> "{c}")""" if text else "CAST(NULL AS BIGINT)"} AS padded,
       {f"""CAST(max(length("{c}")) AS INTEGER)""" if text else "CAST(NULL AS INTEGER)"} AS max_length
FROM {table}""" for c, text in columns.items())


_CLOCKS = dict.fromkeys(("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime"), False)
PROFILE_RAW_TABLES_SQL = "\nUNION ALL ".join(_profile_sql(table, columns) for table, columns in {
    "flight_records": {"Year_Month_Day_Micros": False, "UniqueCarrier": True, "FlightNum": False, "Origin": True, "Dest": True,
                       "TailNum": True, **_CLOCKS, "ArrDelay": True, "CRSElapsedTime": False, "Distance": False, "landed_at": False},
    "flight_dump_recent": {"FlightDateMicros": False, "Carrier": True, "FlightNum": False, "Origin": True, "Dest": True,
                           "TailNum": True, **_CLOCKS, "DEP_DELAY": True, "ArrDelay": False, "CRSElapsedTime": False,
                           "Distance": False, "landed_at": False},
    "plane_registry": dict.fromkeys(("tailnum", "type", "manufacturer", "issue_date", "model", "status", "aircraft_type",
                                     "engine_type", "year"), True),
    "airport_list": {**dict.fromkeys(("iata", "airport", "city", "state", "country"), True), "lat": False, "long": False},
    "carrier_codes": dict.fromkeys(("Code", "Description"), True),
    "carrier_names": dict.fromkeys(("CarrierCode", "CarrierName", "ActiveFrom"), True),
}.items())


def _distinguishable(df: DataFrame, column: str) -> F.Column:
    """The column as text that differs exactly where its values do, in any time zone."""
    kind, value = df.schema[column].dataType.typeName(), F.col(f"`{column}`")
    if kind == "timestamp":
        value = F.unix_micros(value)
    elif kind in ("float", "double"):
        value = value + F.lit(0.0).cast(kind)  # turns -0.0 into 0.0, which equals it
    return value.cast("string")


def profile_columns(df: DataFrame) -> DataFrame:
    """Missing, blank, padded and distinct values of every column, from one scan.

    Each row becomes one (column, value) pair per column. Equal pairs are
    counted in the scan's own tasks, so a frequent value is one row from
    each, and all figures follow from the counted values. Only the space
    character counts as space. For columns that hold no text blank, padded and
    max_length are null.
    """
    columns = [(i, c, df.schema[c].dataType.typeName() == "string") for i, c in enumerate(df.columns)]
    pairs = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), _distinguishable(df, c).alias("value")) for i, c, _ in columns)))
    counted = df.select(pairs.alias("x")).groupBy("x.i", "x.value").agg(F.count(F.lit(1)).alias("n"))
    value, trimmed = F.col("value"), F.trim("value")

    def rows_where(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    figures = counted.groupBy("i").agg(
        F.sum("n").alias("rows"), rows_where(value.isNull()).alias("nulls"), F.count("value").alias("distinct_values"),
        rows_where(trimmed == "").alias("blank"), rows_where((trimmed != "") & (trimmed != value)).alias("padded"),
        F.max(F.char_length("value")).alias("max_length"))
    names = df.sparkSession.createDataFrame(columns, "i int, column_name string, is_text boolean")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct_values")]
    of_text = [F.when(F.col("is_text"), F.coalesce(c, F.lit(0))).alias(c) for c in ("blank", "padded")]
    return names.join(F.broadcast(figures), "i", "left") \
        .select("column_name", *counts, *of_text, F.when(F.col("is_text"), F.col("max_length")).alias("max_length"))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw tables as delivered."""
    profiles = [profile_columns(raw_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)
