"""Structured Streaming loads of the raw flight dump.

The dump is read with the file stream source. Every job records its progress in
a checkpoint folder: a restart resumes after the last committed micro-batch, and
a rerun over input already read changes nothing.

Jobs that keep one row per flight hold it in a stored table partitioned by
flight month. A micro-batch merges its rows with those of the months it
touches and replaces these months alone, so the result does not depend on the
order in which files are read: the earliest (or latest) landing wins whenever it
comes. Figures derived from the table are replaced month by month, too. A run
takes all files that wait as one micro-batch: each further batch would move the
stored rows of its months again, so many small ones over a long backlog would
cost the square of its size.

A new checkpoint begins a new load, which reads the whole dump again. What a
load leaves beside its table carries the load's own id, so a new load never
takes an earlier one's rows for its own.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions import DAY_MICROS
from tarmac.operators.links import fits_broadcast
from tarmac.operators.metrics import total_of
from tarmac.operators.quality import earliest_per_key, keep_best
from tarmac.operators.schema import INGESTION_COLUMN, stamp_ingestion
from tarmac.plans.airline import (
    FLIGHT_KEY,
    clean_airports,
    clean_carriers,
    clean_flights,
    clean_planes,
    enrich_flights,
    latest_flights,
    published_projection,
)
from tarmac.plans.data_quality import landing_lag_micros, whole_days
from tarmac.plans.star import CLEAN_AIRPORTS_SQL, CLEAN_CARRIERS_SQL, CLEAN_FLIGHTS_SQL, CLEAN_PLANES_SQL
from tarmac.session import run_folder
from tarmac.sources.io import raw_table

LATE_AFTER_DAYS = 7
# For jobs that only add rows and hold a batch's rows while they write them.
FILES_PER_BATCH = 200
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task that stores months may write so many at once; it sorts only the rows of further ones.
OPEN_MONTHS = 64
KEY_MONTH = "flight_month"
# The flight key behind the month it falls in: rows sorted by it are in order for storing by month, too.
MERGE_KEY = (KEY_MONTH, *FLIGHT_KEY)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state after the whole dump has streamed through.
# ---------------------------------------------------------------------------------------------

_PUBLISHED_COLS = ("FlightDate, Carrier, FlightNumber, TailNum, Origin, Dest, Distance, ScheduledDepTime, "
                   "ActualDepTime, ScheduledArrTime, ActualArrTime, DepDelay, ArrDelay, ScheduledElapsedTime")
_KEY = "FlightDate, Carrier, FlightNumber, Origin, Dest"
_REST = ("TailNum", "Distance", "ScheduledDepTime", "ActualDepTime", "ScheduledArrTime", "ActualArrTime",
         "DepDelay", "ArrDelay", "ScheduledElapsedTime")

INCREMENTAL_FLIGHT_LOAD_SQL = f"""
SELECT {_PUBLISHED_COLS}, landed_at FROM ({CLEAN_FLIGHTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY {_KEY}
  ORDER BY landed_at DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _REST)}) = 1
"""


def _first_landed_sql(*columns: str) -> str:
    """First-landed row per flight key; rows landing at the same instant are told apart by ``columns``, ascending."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ("landed_at", *columns))
    return f"""
SELECT {_PUBLISHED_COLS} FROM ({CLEAN_FLIGHTS_SQL}) c
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY {order}) = 1
"""


STREAM_HOURLY_DELAY_SQL = f"""
SELECT date_trunc('hour', ScheduledDepTime) AS window_start, count(*) AS departures, avg(DepDelay) AS mean_dep_delay
FROM ({_first_landed_sql("ScheduledDepTime", "DepDelay")}) k GROUP BY 1
"""

STREAM_ENRICH_FLIGHTS_SQL = f"""
WITH f AS ({_first_landed_sql(*_REST)}),
     c AS (SELECT trim(carrier_code, ' ') AS k, carrier_name FROM ({CLEAN_CARRIERS_SQL}) x),
     a AS (SELECT trim(iata, ' ') AS k, airport FROM ({CLEAN_AIRPORTS_SQL}) x),
     p AS (SELECT trim(TailNum, ' ') AS k, Manufacturer, Model FROM ({CLEAN_PLANES_SQL}) x)
SELECT f.*, c.carrier_name AS CarrierName, o.airport AS OriginAirportName, d.airport AS DestAirportName,
       p.Manufacturer AS PlaneManufacturer, p.Model AS PlaneModel, current_timestamp AS ingestion_ts_utc
FROM f LEFT JOIN c ON f.Carrier = c.k LEFT JOIN a o ON f.Origin = o.k LEFT JOIN a d ON f.Dest = d.k
       LEFT JOIN p ON f.TailNum = p.k
"""

STREAM_LATE_QUARANTINE_SQL = """
SELECT * EXCLUDE (lag), CAST(trunc(lag / 86400000000) AS INTEGER) AS lag_days FROM (
  SELECT *, epoch_us(landed_at)
            - (Year_Month_Day_Micros - ((Year_Month_Day_Micros % 86400000000 + 86400000000) % 86400000000)) AS lag
  FROM flight_records WHERE Year_Month_Day_Micros IS NOT NULL)
WHERE lag > 7 * 86400000000
"""


# ---------------------------------------------------------------------------------------------
# Plumbing
# ---------------------------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _source_pattern(spark: SparkSession, path: str) -> str:
    """The file stream source reads folders; a single file is given as a one-file glob."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def flight_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                  files_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over a flight dump file or folder of Parquet files.

    A micro-batch takes all files that wait, or at most ``files_per_batch``.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(_source_pattern(spark, path))


def load_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the load that a checkpoint folder records; it stays the same over restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def write_batch(df: DataFrame, table: str, batch_id: str) -> None:
    """Write one micro-batch's rows to ``table/batch_id=<load>-<n>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, str], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now through ``handler``, then stop.

    ``handler`` gets each micro-batch and its id: the load's id and the batch's number in it.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, number: int) -> None:
        handler(batch, f"{load_id(spark, checkpoint)}-{number}")

    query = (stream.writeStream.foreachBatch(handle).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def clean_schema(spark: SparkSession, schema: StructType) -> StructType:
    """Columns that cleaned and projected rows of a raw dump with ``schema`` have."""
    return published_projection(clean_flights(spark.createDataFrame([], schema))).schema


def replace_months(df: DataFrame, table: str, gathered: bool = False) -> None:
    """Replace the flight months that ``df`` holds in ``table`` and leave its other months alone.

    Rows are first brought together by month, so that each month gets few
    files, unless they are ``gathered`` already, as those read from a table
    stored by month are.
    """
    df = df if gathered else df.hint("rebalance", F.col(KEY_MONTH))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(KEY_MONTH).parquet(table))


@contextmanager
def months_side_by_side(session: SparkSession) -> Iterator[None]:
    """Writes by month keep one file open per month, where they would sort all rows by month first.

    A task that reads stored rows has many more of them than fit its memory
    once unpacked, so that sort would spill most of a large table to disk.
    """
    session.conf.set(OPEN_FILES_CONF, OPEN_MONTHS)
    try:
        yield
    finally:
        session.conf.unset(OPEN_FILES_CONF)


def with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn(KEY_MONTH, F.date_format("FlightDate", "yyyy-MM"))


def gather_flights(rows: DataFrame) -> DataFrame:
    """Bring all rows of a day's flights together, with their month.

    This one exchange serves both the choice of a row per flight (``MERGE_KEY``)
    and the storing by month, which gets at most one file per day.
    """
    return with_month(rows.repartition("FlightDate"))


def upsert_flights(spark: SparkSession, target: str, pick: Callable[[DataFrame, Sequence[str]], DataFrame],
                   publish: Callable[[DataFrame], None] | None = None, columns: Sequence[str] | None = None,
                   stamp: bool = False) -> Callable[[DataFrame, str], None]:
    """A micro-batch handler that keeps ``target/table`` at one clean row per flight key.

    1. The batch's rows are merged with the stored rows of the months they
       touch; ``pick`` chooses one row per key, given the rows and the key's
       columns. The merged months are written to
       ``target/_staging/batch_id=<load>-<n>``.
    2. They replace exactly those months of the table.
    3. ``publish`` gets them to renew what is derived from these months.

    A batch retried after a failure uses its staged rows if they are complete
    and only repeats the steps after that: the table may have lost a month in
    the middle of the replacement, and the staged copy still holds it. Staged
    rows that this run wrote go once the next batch shows that theirs is
    committed. ``columns`` limits what is kept of a row; ``stamp`` adds the
    instant at which the batch began to its rows.
    """
    table, staging = f"{target}/table", f"{target}/_staging"
    staged_here: list[str] = []

    def handle(batch: DataFrame, batch_id: str) -> None:
        began = _dt.datetime.now(_dt.timezone.utc)
        while staged_here:
            fs, folder = _fs(spark, staged_here.pop())
            fs.delete(folder, True)
        staged = f"{staging}/batch_id={batch_id}"
        incoming = published_projection(clean_flights(batch))
        incoming = incoming.select(*columns) if columns else incoming
        incoming = stamp_ingestion(incoming, began) if stamp else incoming
        stored_schema = with_month(incoming).schema
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            rows = incoming
            if path_exists(spark, table):
                months = [r[0] for r in with_month(incoming).select(KEY_MONTH).distinct().collect()]
                stored = spark.read.schema(stored_schema).parquet(table).where(F.col(KEY_MONTH).isin(months))
                rows = stored.drop(KEY_MONTH).unionByName(incoming)
            merged = pick(gather_flights(rows), MERGE_KEY)
            merged.write.mode("overwrite").option("compression", "zstd").partitionBy(KEY_MONTH).parquet(staged)
            staged_here.append(staged)
        # A stream runs in a session of its own, so the caller's settings stay as they are.
        own = batch.sparkSession
        touched = own.read.schema(stored_schema).parquet(staged)
        with months_side_by_side(own):
            replace_months(touched, table, gathered=True)
            if publish:
                publish(touched)

    return handle


def first_landed(rows: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """The earliest-landed row of each flight key."""
    return earliest_per_key(rows, key, "landed_at")


def read_months(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """Rows of a table partitioned by flight month; none when no batch has written it."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, table):
        return empty
    return spark.read.schema(empty.schema).parquet(table).select(*empty.columns)


# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------

def incremental_flight_load(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Keep a clean flight table current as raw rows land: clean each batch, upsert by flight key.

    A key is inserted when new and replaced when the incoming row landed
    later than the stored one. Returns the target: published columns plus
    landed_at.
    """
    schema = spark.read.parquet(source).schema
    run_to_end(flight_stream(spark, source, schema), upsert_flights(spark, target, latest_flights), checkpoint)
    return read_months(spark, f"{target}/table", clean_schema(spark, schema))


def last_landed(rows: DataFrame, key: Sequence[str] = FLIGHT_KEY) -> DataFrame:
    """The latest-landed row of each flight key; of rows that landed together, the one stamped first."""
    rest = [c for c in rows.columns if c not in (*key, "landed_at", INGESTION_COLUMN)]
    return keep_best(rows, key, [F.desc("landed_at"), F.asc(INGESTION_COLUMN), *(F.desc_nulls_last(c) for c in rest)])


def stream_publish_flights(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Keep the published flights table current as raw rows land, each row stamped by the batch that last changed it.

    A key is inserted when new and replaced whole when the incoming row landed
    later than the stored one. All other rows keep their stamp. Returns the
    columns of the table that is published in one go.
    """
    schema = spark.read.parquet(source).schema
    run_to_end(flight_stream(spark, source, schema), upsert_flights(spark, target, last_landed, stamp=True), checkpoint)
    stamped = stamp_ingestion(spark.createDataFrame([], clean_schema(spark, schema)))
    return read_months(spark, f"{target}/table", stamped.schema).drop("landed_at")


def stream_carrier_share(spark: SparkSession, source: str, state: str, checkpoint: str) -> DataFrame:
    """Live market share: distinct flights per carrier, kept current batch by batch.

    The flight keys seen so far are a stored table, so a repeat or re-send adds
    nothing and no key is held in memory. After each batch the counts per
    carrier of the months it touched are renewed in ``state/carriers``.
    """
    counts_table = f"{state}/carriers"

    def count(months: DataFrame) -> None:
        replace_months(months.groupBy(KEY_MONTH, "Carrier").agg(F.count(F.lit(1)).alias("flights")), counts_table)

    handler = upsert_flights(spark, state, lambda rows, _: rows.distinct(), count, columns=FLIGHT_KEY)
    run_to_end(flight_stream(spark, source), handler, checkpoint)
    counts = read_months(spark, counts_table, "Carrier string, flights bigint").groupBy("Carrier") \
        .agg(F.sum("flights").alias("flights"))
    return counts.select("Carrier", "flights", (F.col("flights") / total_of(counts, "flights")).alias("share"))


def hour_start(ts: str) -> F.Column:
    """Start of the clock hour holding a ``timestamp_ntz``, without going through any time zone."""
    day = F.to_date(F.col(ts)).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(F.col(ts)), day)


def stream_hourly_delay(spark: SparkSession, source: str, state: str, checkpoint: str) -> DataFrame:
    """Departures and mean departure delay per scheduled-departure clock hour, as rows land.

    The first-landed row of each flight key counts, whichever file it comes in;
    no row is dropped for lateness. After each batch ``state/hours`` holds the
    new totals of every hour in the months it touched: a flight departs in the
    month of its flight date, so these months hold all flights of their hours.
    """
    hours_table = f"{state}/hours"

    def total(months: DataFrame) -> None:
        replace_months(months.groupBy(KEY_MONTH, hour_start("ScheduledDepTime").alias("window_start"))
                       .agg(F.count(F.lit(1)).alias("departures"), F.avg("DepDelay").alias("mean_dep_delay")),
                       hours_table)

    columns = (*FLIGHT_KEY, "ScheduledDepTime", "DepDelay", "landed_at")
    handler = upsert_flights(spark, state, first_landed, total, columns=columns)
    run_to_end(flight_stream(spark, source), handler, checkpoint)
    return read_months(spark, hours_table, "window_start timestamp_ntz, departures bigint, mean_dep_delay double")


def stream_late_quarantine(spark: SparkSession, source: str, state: str, checkpoint: str) -> DataFrame:
    """Route raw rows landing more than seven days after their flight date to a late-data table.

    Other rows go on to cleaning (``state/clean``). Returns the late rows that
    this load has found, unchanged, with ``lag_days``. Rows of a load with
    another checkpoint stay in the table, under that load's id.
    """
    late_table, clean_table = f"{state}/late", f"{state}/clean"
    schema = spark.read.parquet(source).schema
    first = schema.fieldNames()[0]

    def handle(batch: DataFrame, batch_id: str) -> None:
        lag = landing_lag_micros(F.col(first), F.col("landed_at"))
        is_late = F.col(first).isNotNull() & (lag > LATE_AFTER_DAYS * DAY_MICROS)
        marked = batch.withColumn("__late", F.coalesce(is_late, F.lit(False))).persist()
        late = marked.where("__late").drop("__late").withColumn("lag_days", whole_days(lag))
        write_batch(late, late_table, batch_id)
        write_batch(clean_flights(marked.where(~F.col("__late")).drop("__late")), clean_table, batch_id)
        marked.unpersist()

    run_to_end(flight_stream(spark, source, schema, FILES_PER_BATCH), handle, checkpoint)
    if not path_exists(spark, late_table):
        return spark.createDataFrame([], schema.add("lag_days", "int"))
    return spark.read.parquet(late_table).where(F.col("batch_id").startswith(load_id(spark, checkpoint))).drop("batch_id")


def stream_enrich_flights(spark: SparkSession, source: str, dimensions: dict[str, DataFrame], state: str,
                          checkpoint: str) -> DataFrame:
    """Add newly landed flights, cleaned, deduplicated (first landing wins) and enriched, to a gold table.

    ``dimensions`` holds the clean 'airports', 'carriers' and 'planes'
    tables, read as static inputs; they are stored once under ``state`` so
    every batch joins the same rows. ``state/gold`` is renewed for the months a
    batch touches, as an earlier landing may replace a flight already there.
    """
    gold_table = f"{state}/gold"
    dims = {}
    for name in ("airports", "carriers", "planes"):
        dimensions[name].write.mode("overwrite").parquet(f"{state}/dim_{name}")
        dims[name] = spark.read.parquet(f"{state}/dim_{name}")
    small = {name: fits_broadcast(dim) for name, dim in dims.items()}

    def enrich(flights: DataFrame) -> DataFrame:
        return enrich_flights(flights.drop("landed_at"), dims["airports"], dims["carriers"], dims["planes"], broadcast=small)

    def add(months: DataFrame) -> None:
        # Joins with small dimensions leave the flights where they are, by month.
        replace_months(with_month(enrich(months.drop(KEY_MONTH))), gold_table, gathered=all(small.values()))

    schema = spark.read.parquet(source).schema
    run_to_end(flight_stream(spark, source, schema), upsert_flights(spark, state, first_landed, add), checkpoint)
    return read_months(spark, gold_table, enrich(spark.createDataFrame([], clean_schema(spark, schema))).schema)


# ---------------------------------------------------------------------------------------------
# (spark, data_dir) entry points: each run uses fresh folders under the output root.
# ---------------------------------------------------------------------------------------------

def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/flight_records.parquet"


def incremental_flight_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records into an upserted clean flight table and return its final state."""
    root = run_folder(spark, "incremental_flight_load")
    return incremental_flight_load(spark, _source(data_dir), f"{root}/flights", f"{root}/checkpoint")


def stream_publish_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records into the published flights table, load stamp included, and return its final state."""
    root = run_folder(spark, "stream_publish_flights")
    return stream_publish_flights(spark, _source(data_dir), f"{root}/flights", f"{root}/checkpoint")


def stream_carrier_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records into live per-carrier distinct-flight counts and shares."""
    root = run_folder(spark, "stream_carrier_share")
    return stream_carrier_share(spark, _source(data_dir), f"{root}/state", f"{root}/checkpoint")


def stream_hourly_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records into per-hour departures and mean departure delay."""
    root = run_folder(spark, "stream_hourly_delay")
    return stream_hourly_delay(spark, _source(data_dir), f"{root}/state", f"{root}/checkpoint")


def stream_late_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records, quarantining rows that landed more than a week late."""
    root = run_folder(spark, "stream_late_quarantine")
    return stream_late_quarantine(spark, _source(data_dir), f"{root}/state", f"{root}/checkpoint")


def stream_enrich_flights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight_records into an enriched gold fact, against dimensions built from the raw tables."""
    root = run_folder(spark, "stream_enrich_flights")
    dims = {
        "airports": clean_airports(raw_table(spark, data_dir, "airport_list")),
        "carriers": clean_carriers(raw_table(spark, data_dir, "carrier_codes")),
        "planes": clean_planes(raw_table(spark, data_dir, "plane_registry")),
    }
    return stream_enrich_flights(spark, _source(data_dir), dims, f"{root}/state", f"{root}/checkpoint")


__all__ = [
    "flight_stream", "incremental_flight_load", "incremental_flight_load_job", "stream_carrier_share",
    "stream_carrier_share_job", "stream_enrich_flights", "stream_enrich_flights_job", "stream_hourly_delay",
    "stream_hourly_delay_job", "stream_late_quarantine", "stream_late_quarantine_job", "stream_publish_flights",
    "stream_publish_flights_job",
]
