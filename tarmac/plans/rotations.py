"""Aircraft rotations: consecutive legs of one aircraft on one day.

Legs are published flights of registered aircraft (tail found in the clean
registry). Each (TailNum, FlightDate) is ordered by ScheduledDepTime, then
Carrier, FlightNumber, Origin, Dest (nulls first), and each leg sees its
predecessor. The legs are stored once and ordered within each minute of
departure; a small summary per minute links the minutes of a day, so that no
window group grows with the length of an aircraft-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import minutes_between
from tarmac.operators.links import follow_link
from tarmac.operators.metrics import LATE_MINUTES
from tarmac.plans import common
from tarmac.plans.star import CLEAN_PLANES_SQL, published_sql
from tarmac.session import cut_lineage

LEG_ORDER = ("ScheduledDepTime", "Carrier", "FlightNumber", "Origin", "Dest")

_PAIRS_SQL = f"""
WITH published AS ({published_sql('TailNum', 'ScheduledDepTime', 'ActualDepTime', 'ActualArrTime', 'DepDelay', 'ArrDelay')}),
  legs AS (SELECT * FROM published WHERE TailNum IN (SELECT trim(TailNum, ' ') FROM ({CLEAN_PLANES_SQL}) p)),
  pairs AS (
    SELECT *, CAST(row_number() OVER w AS INTEGER) AS leg, lag(Dest) OVER w AS prev_dest,
           lag(ActualArrTime) OVER w AS prev_arr, lag(ArrDelay) OVER w AS prev_arr_delay,
           row_number() OVER w > 1 AS has_prev
    FROM legs
    WINDOW w AS (PARTITION BY TailNum, FlightDate ORDER BY ScheduledDepTime NULLS FIRST, Carrier NULLS FIRST,
                 FlightNumber NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST))
"""


# What a leg carries besides its key.
LEG_COLUMNS = ("TailNum", "ScheduledDepTime", "ActualDepTime", "ActualArrTime", "DepDelay", "ArrDelay")
_DAY = ("TailNum", "FlightDate")


def _leg_order(prefix: str = "") -> list:
    return [F.col(f"{prefix}{c}").asc_nulls_first() for c in LEG_ORDER]


def _pair_legs(legs: DataFrame, group: list[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*_leg_order())
    return legs.select(
        "*",
        F.row_number().over(w).alias("leg"),
        F.lag("Dest").over(w).alias("prev_dest"),
        F.lag("ActualArrTime").over(w).alias("prev_arr"),
        F.lag("ArrDelay").over(w).alias("prev_arr_delay"),
    )


def pair_consecutive_legs(legs: DataFrame) -> DataFrame:
    """Each leg with its position in its aircraft-day and its predecessor's Dest, arrival and ArrDelay.

    The day's legs are split by the minute of ScheduledDepTime, a monotone
    function of the first ordering column, so each minute holds a contiguous
    run of the day's order. Each minute is ordered on its own; a small
    per-minute summary (legs, last leg's Dest, arrival and delay) then gives
    every minute its offset in the day and the leg just before it. ``legs`` is
    read twice; pass a stored table or a checkpoint.
    """
    minute = F.coalesce(F.hour("ScheduledDepTime") * 60 + F.minute("ScheduledDepTime"), F.lit(-1))
    legs = legs.withColumn("__minute", minute)
    paired = _pair_legs(legs, [*_DAY, "__minute"])
    last = F.max(F.struct(*[F.struct(F.col(c).isNotNull(), F.col(c)) for c in LEG_ORDER],
                          F.col("Dest").alias("dest"), F.col("ActualArrTime").alias("arr"),
                          F.col("ArrDelay").alias("arr_delay")))
    summary = legs.groupBy(*_DAY, "__minute").agg(F.count(F.lit(1)).alias("__n"), last.alias("__last"))
    w = Window.partitionBy(*_DAY).orderBy("__minute")
    summary = summary.select(
        *_DAY, "__minute",
        (F.sum("__n").over(w) - F.col("__n")).alias("__offset"),
        F.lag("__last.dest").over(w).alias("__b_dest"),
        F.lag("__last.arr").over(w).alias("__b_arr"),
        F.lag("__last.arr_delay").over(w).alias("__b_delay"),
    )
    joined = paired.join(summary, [*_DAY, "__minute"])
    first_in_minute = F.col("leg") == 1
    return joined.select(
        *[c for c in paired.columns if c not in ("leg", "prev_dest", "prev_arr", "prev_arr_delay", "__minute")],
        (F.col("leg") + F.col("__offset")).alias("leg"),
        F.when(first_in_minute, F.col("__b_dest")).otherwise(F.col("prev_dest")).alias("prev_dest"),
        F.when(first_in_minute, F.col("__b_arr")).otherwise(F.col("prev_arr")).alias("prev_arr"),
        F.when(first_in_minute, F.col("__b_delay")).otherwise(F.col("prev_arr_delay")).alias("prev_arr_delay"),
    )


def aircraft_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published flights of registered aircraft, each with its position in the aircraft-day and its predecessor."""
    flights = common.published_rows(spark, data_dir, LEG_COLUMNS)
    small = common.dimension_fits_broadcast(spark, data_dir, "plane_registry")
    legs = follow_link(common.planes(spark, data_dir), flights, "TailNum", "TailNum", trim_source=True,
                       broadcast=small)
    return pair_consecutive_legs(cut_lineage(legs))


def _turns(pairs: DataFrame) -> DataFrame:
    return pairs.where((F.col("leg") > 1) & F.col("Origin").isNotNull() & F.col("prev_dest").isNotNull()
                       & (F.col("Origin") == F.col("prev_dest")))


TAIL_ROTATION_CHECK_SQL = _PAIRS_SQL + """
SELECT TailNum, FlightDate, leg, prev_dest, Origin, Carrier, FlightNumber FROM pairs
WHERE has_prev AND (Origin IS NULL OR prev_dest IS NULL OR Origin <> prev_dest)
"""


def tail_rotation_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive legs of one aircraft-day where the next leg does not leave from where the last arrived."""
    pairs = aircraft_legs(spark, data_dir)
    broken = (F.col("leg") > 1) & (F.col("Origin").isNull() | F.col("prev_dest").isNull()
                                   | (F.col("Origin") != F.col("prev_dest")))
    return pairs.where(broken).select("TailNum", "FlightDate", F.col("leg").cast("int").alias("leg"), "prev_dest",
                                      "Origin", "Carrier", "FlightNumber")


AIRCRAFT_TURNAROUND_SQL = _PAIRS_SQL + """
, t AS (SELECT Origin AS station, CAST(trunc((epoch(ActualDepTime) - epoch(prev_arr)) / 60) AS INTEGER) AS g
        FROM pairs WHERE has_prev AND Origin = prev_dest)
SELECT station, count(*) AS turns, count(g) AS known, median(g)::DOUBLE AS median_ground_minutes FROM t GROUP BY station
"""


def aircraft_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: turns, turns with a known ground time, and the median ground minutes."""
    turns = _turns(aircraft_legs(spark, data_dir)).select(
        F.col("Origin").alias("station"), minutes_between("prev_arr", "ActualDepTime").alias("ground"))
    return turns.groupBy("station").agg(F.count(F.lit(1)).alias("turns"), F.count("ground").alias("known"),
                                        F.median("ground").cast("double").alias("median_ground_minutes"))


DELAY_PROPAGATION_SQL = _PAIRS_SQL + """
SELECT Carrier, count(*) FILTER (WHERE prev_arr_delay >= 15) AS after_late,
       count(*) FILTER (WHERE prev_arr_delay >= 15 AND DepDelay >= 15) AS late_after_late,
       count(*) FILTER (WHERE prev_arr_delay < 15) AS after_on_time,
       count(*) FILTER (WHERE prev_arr_delay < 15 AND DepDelay >= 15) AS late_after_on_time
FROM pairs WHERE has_prev AND Origin = prev_dest GROUP BY Carrier
"""


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier of the next leg: late departures after late versus after on-time arrivals of the aircraft."""
    turns = _turns(aircraft_legs(spark, data_dir))
    prev_late = F.col("prev_arr_delay") >= LATE_MINUTES
    prev_on_time = F.col("prev_arr_delay") < LATE_MINUTES
    dep_late = F.col("DepDelay") >= LATE_MINUTES
    return turns.groupBy("Carrier").agg(
        F.count_if(prev_late).alias("after_late"), F.count_if(prev_late & dep_late).alias("late_after_late"),
        F.count_if(prev_on_time).alias("after_on_time"),
        F.count_if(prev_on_time & dep_late).alias("late_after_on_time"))


DELAY_ORIGINS_SQL = _PAIRS_SQL + """
, marked AS (SELECT *, coalesce(has_prev AND Origin = prev_dest AND prev_arr_delay >= 15 AND DepDelay >= 15, false) AS goes_on FROM pairs),
  numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY TailNum, FlightDate ORDER BY leg) AS chain FROM marked),
  chains AS (
    SELECT max(Origin) FILTER (WHERE NOT goes_on) AS airport, count(*) FILTER (WHERE NOT goes_on AND DepDelay >= 15) AS started,
           count(*) FILTER (WHERE goes_on) AS passed_on, coalesce(sum(DepDelay) FILTER (WHERE goes_on), 0) AS minutes
    FROM numbered GROUP BY TailNum, FlightDate, chain)
SELECT airport, CAST(sum(started) AS BIGINT) AS started, CAST(sum(passed_on) AS BIGINT) AS passed_on,
       CAST(sum(minutes) AS BIGINT) AS passed_on_minutes, max(passed_on) AS longest
FROM chains WHERE started + passed_on > 0 GROUP BY airport
"""


def late_chains(legs: DataFrame) -> DataFrame:
    """Per airport: late departures that begin there, and those passed on to later legs of the same aircraft and day.

    A late departure is passed on if the aircraft had arrived late at the same
    airport just before; it belongs to the airport where that chain of legs
    began. Only passed-on departures are put in order: a run of them has
    consecutive leg numbers, and the leg before the run began the chain.
    ``legs`` are those of ``aircraft_legs`` and are read three times.
    """
    late = F.coalesce(F.col("DepDelay") >= LATE_MINUTES, F.lit(False))
    goes_on = late & F.coalesce((F.col("leg") > 1) & (F.col("Origin") == F.col("prev_dest"))
                                & (F.col("prev_arr_delay") >= LATE_MINUTES), F.lit(False))
    none = F.lit(0).cast("long")
    started = legs.where(late & ~goes_on).groupBy("Origin").agg(
        F.count(F.lit(1)).alias("started"), none.alias("passed_on"), none.alias("minutes"), none.alias("longest"))
    place = F.row_number().over(Window.partitionBy(*_DAY).orderBy("leg"))
    runs = legs.where(goes_on).select(*_DAY, "leg", "DepDelay", (F.col("leg") - place).alias("run")).groupBy(*_DAY, "run").agg(
        (F.min("leg") - 1).alias("leg"), F.count(F.lit(1)).alias("n"), F.sum("DepDelay").alias("minutes"))
    passed_on = runs.join(legs.select(*_DAY, "leg", "Origin"), [*_DAY, "leg"]).groupBy("Origin").agg(
        none.alias("started"), F.sum("n").alias("passed_on"), F.sum("minutes").alias("minutes"), F.max("n").alias("longest"))
    return started.unionByName(passed_on).groupBy(F.col("Origin").alias("airport")).agg(
        F.sum("started").alias("started"), F.sum("passed_on").alias("passed_on"),
        F.sum("minutes").alias("passed_on_minutes"), F.max("longest").alias("longest"))


def delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airports where aircraft's late days begin, with the late departures and minutes passed on from there."""
    legs = aircraft_legs(spark, data_dir).select(*_DAY, "leg", "Origin", "prev_dest", "prev_arr_delay", "DepDelay")
    return late_chains(cut_lineage(legs))
