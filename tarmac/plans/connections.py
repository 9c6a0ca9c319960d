"""Onward connections that the schedule offers at each airport, and those that late arrivals break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import common
from tarmac.plans.airline import FLIGHT_KEY, clean_flights, latest_flights
from tarmac.plans.star import CLEAN_FLIGHTS_ROLLOVER_SQL, published_sql

#: Shortest and longest time between two flights that makes a connection.
MIN_MINUTES, MAX_MINUTES = 30, 180
TIMES = ("ScheduledDepTime", "ActualDepTime", "ScheduledArrTime", "ActualArrTime")

MISSED_CONNECTIONS_SQL = f"""
WITH flights AS ({published_sql(*TIMES, clean=CLEAN_FLIGHTS_ROLLOVER_SQL)}),
  pairs AS (
    SELECT a.Dest AS airport, a.ActualArrTime AS arrived, b.ActualDepTime AS departed
    FROM flights a JOIN flights b ON a.Dest = b.Origin AND a.Origin <> a.Dest AND b.Dest <> b.Origin AND a.Origin <> b.Dest
     AND b.ScheduledDepTime BETWEEN a.ScheduledArrTime + INTERVAL {MIN_MINUTES} MINUTE AND a.ScheduledArrTime + INTERVAL {MAX_MINUTES} MINUTE)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE arrived IS NOT NULL AND departed IS NOT NULL) AS known,
       count(*) FILTER (WHERE departed < arrived + INTERVAL {MIN_MINUTES} MINUTE) AS missed,
       CASE WHEN known > 0 THEN missed / known END AS missed_share
FROM pairs GROUP BY airport
"""


def _seconds(col: str):
    return F.unix_seconds(F.col(col).cast("timestamp"))


def broken_connections(flights: DataFrame, min_minutes: int = MIN_MINUTES, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Per airport: scheduled connections, those with known actual times, and those missed.

    A connection is a flight in and a scheduled flight out to a third airport,
    ``min_minutes`` to ``max_minutes`` later; it is missed if in fact less than
    ``min_minutes`` were left. Flights meet by airport and stretch of time, each
    stretch as long as the range of waits, so an arrival looks into two at most
    and a busy airport is spread over as many groups as its days have stretches.
    """
    low, high = 60 * min_minutes, 60 * max_minutes
    stretch = max(high - low, 1)
    elsewhere = flights.where("Origin != Dest")
    first = elsewhere.select(F.col("Dest").alias("airport"), F.col("Origin").alias("from"), _seconds("ScheduledArrTime").alias("due"),
                             _seconds("ActualArrTime").alias("arrived")).where("due IS NOT NULL")
    first = first.withColumn("stretch", F.explode(F.sequence(F.floor((F.col("due") + low) / stretch), F.floor((F.col("due") + high) / stretch))))
    onward = elsewhere.select(F.col("Origin").alias("airport"), F.col("Dest").alias("to"), _seconds("ScheduledDepTime").alias("leaves"),
                              _seconds("ActualDepTime").alias("departed")).withColumn("stretch", F.floor(F.col("leaves") / stretch))
    wait = F.col("leaves") - F.col("due")
    pairs = first.join(onward, ["airport", "stretch"]).where((F.col("from") != F.col("to")) & (wait >= low) & (wait <= high))
    left = F.col("departed") - F.col("arrived")
    known, missed = F.col("known"), F.col("missed")
    return pairs.groupBy("airport").agg(F.count(F.lit(1)).alias("connections"), F.count(left).alias("known"), F.count_if(left < low).alias("missed")) \
        .withColumn("missed_share", F.when(known > 0, missed / known))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where late arrivals break onward connections; flights around midnight count on their true days."""
    clean = clean_flights(common.raw_flights(spark, data_dir), rollover=True)
    landed = [c for c in clean.columns if c == "landed_at"]
    return broken_connections(latest_flights(clean.select(*FLIGHT_KEY, *TIMES, *landed)))
