"""Dashboard and planning reports over the published flight fact.

Every job reads flight_records from the data folder, publishes it (one row
per flight business key) and aggregates; given ``flights``, an already
published table such as the one ``build_star`` stores, it reads that instead.
Only the columns a report needs are read. Groups are combined map-side
before any shuffle, joins to dimensions happen after aggregation where the
result allows it, and shares divide by totals over aggregated rows.
The ``*_SQL`` constants state each result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.links import maybe_broadcast
from tarmac.operators.metrics import (
    LATE_MINUTES,
    fleet_usage,
    market_share,
    median_delay,
    median_of_counted,
    on_time_rate,
    punctuality,
    total_of,
)
from tarmac.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tarmac.plans import common
from tarmac.plans.airline import FLIGHT_KEY, enrich_flights
from tarmac.plans.star import (
    CLEAN_AIRPORTS_SQL,
    CLEAN_CARRIERS_SQL,
    CLEAN_PLANES_SQL,
    ENRICH_FLIGHTS_SQL,
    published_sql,
)


def _published(*columns: str) -> str:
    return f"WITH published AS ({published_sql(*columns)})\n"


def _rate(known: str = "known", late: str = "late") -> str:
    return f"CASE WHEN {known} > 0 THEN ({known} - {late}) / {known} END"


def _punct_sql(group_cols: str, count_name: str = "flights", col: str = "ArrDelay",
               where: str = "TRUE", select_cols: str | None = None) -> str:
    select_cols = select_cols or group_cols
    columns = [c for c in ("ScheduledDepTime", col) if c == col or c in group_cols]
    return _published(*columns) + f"""
SELECT {select_cols}, {count_name}, known, late, {_rate()} AS on_time_rate FROM (
  SELECT {group_cols}, count(*) AS {count_name}, count({col}) AS known, count(*) FILTER (WHERE {col} >= 15) AS late
  FROM published WHERE {where} GROUP BY ALL)
"""


def _flights(spark: SparkSession, data_dir: str, flights: DataFrame | None, *columns: str) -> DataFrame:
    """Flight key and ``columns`` of the published ``flights`` given, else of flight_records once published."""
    if flights is not None:
        return flights.select(*FLIGHT_KEY, *columns)
    return common.published_rows(spark, data_dir, columns)


# ---------------------------------------------------------------------------------------------
# Shares and medians
# ---------------------------------------------------------------------------------------------

CARRIER_SHARE_MEDIAN_DELAY_SQL = _published("DepDelay") + f"""
, agg AS (SELECT Carrier, count(*) AS flights, median(DepDelay)::DOUBLE AS median_dep_delay
          FROM published GROUP BY Carrier)
SELECT a.Carrier, c.carrier_name, a.flights, a.flights / sum(a.flights) OVER () AS share, a.median_dep_delay
FROM agg a LEFT JOIN ({CLEAN_CARRIERS_SQL}) c ON a.Carrier = c.carrier_code
"""


def carrier_share_and_median_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None,
                                   carriers: DataFrame | None = None) -> DataFrame:
    """Each carrier's name, share of published flights and median departure delay.

    Aggregates the fact first (one row per carrier), then attaches the name
    from the carrier dimension (``carriers`` if given), whose codes are unique.
    """
    per_carrier = _flights(spark, data_dir, flights, "DepDelay").groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.median("DepDelay").cast("double").alias("median_dep_delay"))
    per_carrier = per_carrier.withColumn("share", F.col("flights") / total_of(per_carrier, "flights"))
    small = "auto" if carriers is not None else common.dimension_fits_broadcast(spark, data_dir, "carrier_codes")
    carriers = common.carriers(spark, data_dir) if carriers is None else carriers
    names = maybe_broadcast(carriers.select("carrier_code", "carrier_name"), small)
    joined = per_carrier.join(names, per_carrier["Carrier"] == names["carrier_code"], "left")
    return joined.select("Carrier", "carrier_name", "flights", "share", "median_dep_delay")


MEDIAN_DELAY_SQL = _published("DepDelay") + """
SELECT median(DepDelay)::DOUBLE AS median_dep_delay, count(DepDelay) AS known_delays FROM published
"""


def overall_median_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """The exact median departure delay over all published flights, and how many delays are known."""
    out = median_delay(_flights(spark, data_dir, flights, "DepDelay"), "DepDelay")
    return out.select(F.col("median_DepDelay").alias("median_dep_delay"), F.col("known").alias("known_delays"))


MARKET_SHARE_SQL = _published() + """
SELECT Carrier, count(*) AS flights, count(*) / sum(count(*)) OVER () AS share FROM published GROUP BY Carrier
"""


def carrier_market_share(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Each carrier's published flights and their fraction of all published flights."""
    return market_share(_flights(spark, data_dir, flights), "Carrier").select("Carrier", "flights", "share")


MARKET_SHARE_BY_MONTH_SQL = _published() + """
SELECT Year, Month, Carrier, flights, flights / sum(flights) OVER (PARTITION BY Year, Month) AS share FROM (
  SELECT CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month, Carrier,
         count(*) AS flights
  FROM published GROUP BY ALL)
"""


def monthly_market_share(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Each carrier's share of published flights per calendar month."""
    df = _flights(spark, data_dir, flights).withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    return market_share(df, "Carrier", within=("Year", "Month")).select("Year", "Month", "Carrier", "flights",
                                                                        "share")


CARRIER_SHARE_BY_AIRPORT_SQL = _published() + """
SELECT Origin, Carrier, count(*) AS departures, count(*) / sum(count(*)) OVER (PARTITION BY Origin) AS share
FROM published GROUP BY Origin, Carrier
"""


def airport_carrier_shares(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Every carrier's departures at each departure airport and its share of them."""
    out = market_share(_flights(spark, data_dir, flights), "Carrier", within=("Origin",), count_name="departures")
    return out.select("Origin", "Carrier", "departures", "share")


MEDIAN_DELAY_BY_ROUTE_SQL = _published("DepDelay", "ArrDelay") + """
SELECT Origin, Dest, count(*) AS flights, median(DepDelay)::DOUBLE AS median_dep_delay,
       median(ArrDelay)::DOUBLE AS median_arr_delay
FROM published GROUP BY Origin, Dest
"""


def route_median_delays(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Median departure and arrival delay per directed route."""
    counted = _flights(spark, data_dir, flights, "DepDelay", "ArrDelay") \
        .groupBy("Origin", "Dest", "DepDelay", "ArrDelay").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("Origin", "Dest").agg(
        F.sum("n").alias("flights"), median_of_counted("DepDelay", "n").alias("median_dep_delay"),
        median_of_counted("ArrDelay", "n").alias("median_arr_delay"))


MEDIAN_DELAY_BY_ORIGIN_MONTH_SQL = _published("DepDelay") + """
SELECT Origin, CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month,
       count(*) AS departures, median(DepDelay)::DOUBLE AS median_dep_delay
FROM published GROUP BY ALL
"""


def origin_monthly_median_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Monthly median departure delay per departure airport."""
    df = _flights(spark, data_dir, flights, "DepDelay").withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    counted = df.groupBy("Origin", "Year", "Month", "DepDelay").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("Origin", "Year", "Month").agg(
        F.sum("n").alias("departures"), median_of_counted("DepDelay", "n").alias("median_dep_delay"))


ROUTE_SEASONALITY_SQL = _published("DepDelay") + """
, d AS (SELECT *, CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month FROM published),
  y AS (SELECT Origin, Dest, Year, median(DepDelay)::DOUBLE AS year_median_dep_delay FROM d GROUP BY ALL),
  m AS (SELECT Origin, Dest, Year, Month, count(*) AS flights, median(DepDelay)::DOUBLE AS median_dep_delay FROM d GROUP BY ALL)
SELECT m.*, y.year_median_dep_delay, m.median_dep_delay - y.year_median_dep_delay AS difference
FROM m JOIN y ON m.Origin IS NOT DISTINCT FROM y.Origin AND m.Dest IS NOT DISTINCT FROM y.Dest AND m.Year = y.Year
"""


def route_seasonality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Each route's flights and median departure delay per month, against the route's median of that year.

    Flights are counted once per route, month and delay. Both medians come from
    these counts, so the year's is that of all its flights.
    """
    df = _flights(spark, data_dir, flights, "DepDelay").withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    counted = df.groupBy("Origin", "Dest", "Year", "Month", "DepDelay").agg(F.count(F.lit(1)).alias("n"))
    year_median = F.percentile("DepDelay", F.lit(0.5), F.col("n")).over(Window.partitionBy("Origin", "Dest", "Year")).cast("double")
    monthly = counted.withColumn("year_median_dep_delay", year_median) \
        .groupBy("Origin", "Dest", "Year", "Month", "year_median_dep_delay") \
        .agg(F.sum("n").alias("flights"), median_of_counted("DepDelay", "n").alias("median_dep_delay"))
    return monthly.select("Origin", "Dest", "Year", "Month", "flights", "median_dep_delay", "year_median_dep_delay",
                          (F.col("median_dep_delay") - F.col("year_median_dep_delay")).alias("difference"))


DAILY_OPERATIONS_SUMMARY_SQL = _published("ActualDepTime", "DepDelay", "ArrDelay") + f"""
SELECT FlightDate, flights, no_departure, known, late, {_rate()} AS on_time_rate, median_dep_delay FROM (
  SELECT FlightDate, count(*) AS flights, count(*) FILTER (WHERE ActualDepTime IS NULL) AS no_departure,
         count(ArrDelay) AS known, count(*) FILTER (WHERE ArrDelay >= 15) AS late, median(DepDelay)::DOUBLE AS median_dep_delay
  FROM published GROUP BY FlightDate)
"""


def daily_operations(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per flight date: flights, missing departures, arrival punctuality and median departure delay."""
    counted = _flights(spark, data_dir, flights, "ActualDepTime", "DepDelay", "ArrDelay").groupBy("FlightDate", "DepDelay").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("ActualDepTime").isNull()).alias("no_departure"),
        F.count("ArrDelay").alias("known"),
        F.count_if(F.col("ArrDelay") >= LATE_MINUTES).alias("late"))
    out = counted.groupBy("FlightDate").agg(
        median_of_counted("DepDelay", "flights").alias("median_dep_delay"),
        *(F.sum(c).alias(c) for c in ("flights", "no_departure", "known", "late")))
    out = out.withColumn("on_time_rate", on_time_rate(F.col("known"), F.col("late")))
    return out.select("FlightDate", "flights", "no_departure", "known", "late", "on_time_rate", "median_dep_delay")


AIRPORT_DELAY_MAP_SQL = _published("DepDelay") + f"""
, dep AS (SELECT Origin, count(*) AS departures, median(DepDelay)::DOUBLE AS median_dep_delay
          FROM published GROUP BY Origin)
SELECT a.iata, a.airport, a.latitude, a.longitude, coalesce(d.departures, 0) AS departures, d.median_dep_delay
FROM ({CLEAN_AIRPORTS_SQL}) a LEFT JOIN dep d ON d.Origin = trim(a.iata, ' ')
"""


def airport_delay_map(spark: SparkSession, data_dir: str, flights: DataFrame | None = None,
                      airports: DataFrame | None = None) -> DataFrame:
    """Each listed airport (of ``airports`` if given) with coordinates, departures and median departure delay.

    Departures are aggregated per Origin first, so the join is between two
    small tables: the airport list and one row per departure airport.
    """
    dep = _flights(spark, data_dir, flights, "DepDelay").where(F.col("Origin").isNotNull()) \
        .groupBy("Origin", "DepDelay").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("Origin").agg(F.sum("n").alias("departures"), median_of_counted("DepDelay", "n").alias("median_dep_delay"))
    ap = common.airports(spark, data_dir) if airports is None else airports
    joined = ap.join(dep, F.trim(ap["iata"]) == dep["Origin"], "left")
    return joined.select("iata", "airport", "latitude", "longitude",
                         F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"), "median_dep_delay")


# ---------------------------------------------------------------------------------------------
# Punctuality
# ---------------------------------------------------------------------------------------------

PUNCTUALITY_BY_CARRIER_SQL = _punct_sql("Carrier")
PUNCTUALITY_BY_AIRPORT_SQL = _punct_sql("Origin", count_name="departures", col="DepDelay")
PUNCTUALITY_BY_ROUTE_SQL = _punct_sql("Origin, Dest, Carrier")
PUNCTUALITY_BY_HOUR_SQL = _punct_sql("CAST(hour(ScheduledDepTime) AS INTEGER) AS dep_hour", select_cols="dep_hour")
PUNCTUALITY_BY_WEEKDAY_SQL = _punct_sql("CAST(dayofweek(FlightDate) + 1 AS INTEGER) AS DayOfWeek",
                                        select_cols="DayOfWeek")


def carrier_punctuality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights, known arrival delays, late arrivals and on-time rate per carrier."""
    return punctuality(_flights(spark, data_dir, flights, "ArrDelay"), "Carrier")


def airport_departure_punctuality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Departures, known departure delays, late departures and on-time rate per departure airport."""
    return punctuality(_flights(spark, data_dir, flights, "DepDelay"), "Origin", col="DepDelay", count_name="departures")


def route_carrier_punctuality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Arrival punctuality per route and carrier."""
    return punctuality(_flights(spark, data_dir, flights, "ArrDelay"), ["Origin", "Dest", "Carrier"])


def hourly_punctuality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Arrival punctuality by the scheduled departure hour (published clock time)."""
    df = _flights(spark, data_dir, flights, "ScheduledDepTime", "ArrDelay").withColumn("dep_hour", F.hour("ScheduledDepTime"))
    return punctuality(df, "dep_hour")


def weekday_punctuality(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Arrival punctuality by day of week of the flight date (1 is Sunday)."""
    df = _flights(spark, data_dir, flights, "ArrDelay").withColumn("DayOfWeek", F.dayofweek("FlightDate"))
    return punctuality(df, "DayOfWeek")


CARRIER_MONTHLY_TREND_SQL = _published("ArrDelay") + f"""
, m AS (SELECT Carrier, CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month,
               count(*) AS flights, count(ArrDelay) AS known, count(*) FILTER (WHERE ArrDelay >= 15) AS late
        FROM published GROUP BY ALL),
  r AS (SELECT *, {_rate()} AS on_time_rate, Year * 12 + Month AS idx FROM m)
SELECT r.Carrier, r.Year, r.Month, r.flights, r.known, r.late, r.on_time_rate,
       p.on_time_rate AS prev_on_time_rate, r.on_time_rate - p.on_time_rate AS change
FROM r LEFT JOIN r p ON p.Carrier IS NOT DISTINCT FROM r.Carrier AND p.idx = r.idx - 1
"""


def carrier_monthly_on_time_trend(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Monthly on-time rate per carrier and its change from the previous calendar month.

    The previous row of the carrier counts only when it is the month just
    before, so a month without flights gives a null rather than an older month.
    """
    df = _flights(spark, data_dir, flights, "ArrDelay").withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    monthly = punctuality(df, ["Carrier", "Year", "Month"]).withColumn("idx", F.col("Year") * 12 + F.col("Month"))
    w = Window.partitionBy("Carrier").orderBy("idx")
    monthly = monthly.withColumn("prev_on_time_rate", F.when(F.lag("idx").over(w) == F.col("idx") - 1,
                                                             F.lag("on_time_rate").over(w)))
    return monthly.select("Carrier", "Year", "Month", "flights", "known", "late", "on_time_rate",
                          "prev_on_time_rate",
                          (F.col("on_time_rate") - F.col("prev_on_time_rate")).alias("change"))


ROLLING_ON_TIME_RATE_SQL = _published("ArrDelay") + """
, d AS (SELECT Carrier, FlightDate, count(ArrDelay) AS known, count(*) FILTER (WHERE ArrDelay >= 15) AS late
        FROM published GROUP BY Carrier, FlightDate),
  w AS (SELECT Carrier, FlightDate,
               sum(known) OVER (PARTITION BY Carrier ORDER BY FlightDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS known_7d,
               sum(late) OVER (PARTITION BY Carrier ORDER BY FlightDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS late_7d
        FROM d)
SELECT Carrier, FlightDate, CAST(known_7d AS BIGINT) AS known_7d, CAST(late_7d AS BIGINT) AS late_7d,
       CASE WHEN known_7d > 0 THEN (known_7d - late_7d) / known_7d END AS rate_7d
FROM w
"""


def carrier_rolling_on_time_rate(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Seven-calendar-day rolling on-time rate per carrier, for each day it flew.

    Flights are first reduced to one row per carrier and day, so the window
    runs over at most one row per day per carrier.
    """
    daily = _flights(spark, data_dir, flights, "ArrDelay").groupBy("Carrier", "FlightDate").agg(
        F.count("ArrDelay").alias("known"), F.count_if(F.col("ArrDelay") >= LATE_MINUTES).alias("late"))
    w = Window.partitionBy("Carrier").orderBy(F.unix_date("FlightDate")).rangeBetween(-6, 0)
    out = daily.select("Carrier", "FlightDate", F.sum("known").over(w).cast("bigint").alias("known_7d"),
                       F.sum("late").over(w).cast("bigint").alias("late_7d"))
    return out.withColumn("rate_7d", on_time_rate(F.col("known_7d"), F.col("late_7d")))


# ---------------------------------------------------------------------------------------------
# Fleet
# ---------------------------------------------------------------------------------------------

FLEET_USAGE_BY_TAIL_SQL = _published("TailNum", "Distance", "ScheduledElapsedTime") + """
SELECT TailNum, count(*) AS flights, count(DISTINCT FlightDate) AS active_days,
       CAST(sum(Distance) AS BIGINT) AS total_distance, CAST(sum(ScheduledElapsedTime) AS BIGINT) AS scheduled_minutes
FROM published GROUP BY TailNum
"""


def tail_fleet_usage(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights, active days, miles and scheduled block minutes per tail number."""
    return fleet_usage(_flights(spark, data_dir, flights, "TailNum", "Distance", "ScheduledElapsedTime"))


FLEET_USAGE_BY_MODEL_SQL = f"""
SELECT PlaneManufacturer, PlaneModel, count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
       CAST(sum(Distance) AS BIGINT) AS total_distance
FROM ({ENRICH_FLIGHTS_SQL}) e GROUP BY PlaneManufacturer, PlaneModel
"""


def model_fleet_usage(spark: SparkSession, data_dir: str, flights: DataFrame | None = None,
                      enriched: DataFrame | None = None) -> DataFrame:
    """Flights, distinct aircraft and miles per maker and model, from the enriched fact (``enriched`` if given)."""
    if enriched is None:
        flights = common.published(spark, data_dir) if flights is None else flights
        enriched = enrich_flights(flights, common.airports(spark, data_dir), common.carriers(spark, data_dir),
                                  common.planes(spark, data_dir), broadcast=common.small_dimensions(spark, data_dir))
    return enriched.groupBy("PlaneManufacturer", "PlaneModel").agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("TailNum").alias("aircraft"),
        F.sum("Distance").cast("bigint").alias("total_distance"))


AIRCRAFT_AGE_DELAY_SQL = _published("TailNum", "DepDelay", "ArrDelay") + f"""
SELECT build_decade, flights, median_dep_delay, {_rate()} AS on_time_rate FROM (
  SELECT CAST(floor(p.YearManufactured / 10) * 10 AS INTEGER) AS build_decade, count(*) AS flights,
         median(f.DepDelay)::DOUBLE AS median_dep_delay, count(f.ArrDelay) AS known,
         count(*) FILTER (WHERE f.ArrDelay >= 15) AS late
  FROM published f JOIN ({CLEAN_PLANES_SQL}) p ON f.TailNum = trim(p.TailNum, ' ')
  GROUP BY 1)
"""


def build_decade_delays(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights, median departure delay and on-time rate by build decade of the aircraft flown.

    Each flight pairs with every plane row of its tail (inner join), so a
    repeated registration counts the flight twice.
    """
    planes = common.planes(spark, data_dir).select(
        F.trim("TailNum").alias("p_tail"),
        (F.floor(F.col("YearManufactured") / 10) * 10).cast("int").alias("build_decade"))
    planes = maybe_broadcast(planes, common.dimension_fits_broadcast(spark, data_dir, "plane_registry"))
    flights = _flights(spark, data_dir, flights, "TailNum", "DepDelay", "ArrDelay")
    paired = flights.join(planes, flights["TailNum"] == planes["p_tail"], "inner")
    out = paired.groupBy("build_decade").agg(
        F.count(F.lit(1)).alias("flights"), F.median("DepDelay").cast("double").alias("median_dep_delay"),
        F.count("ArrDelay").alias("known"), F.count_if(F.col("ArrDelay") >= LATE_MINUTES).alias("late"))
    return out.select("build_decade", "flights", "median_dep_delay",
                      on_time_rate(F.col("known"), F.col("late")).alias("on_time_rate"))


AIRCRAFT_DAILY_UTILIZATION_SQL = _published("TailNum", "ScheduledElapsedTime") + f"""
, legs AS (SELECT * FROM published WHERE TailNum IN (SELECT trim(TailNum, ' ') FROM ({CLEAN_PLANES_SQL}) p)),
  days AS (SELECT Carrier, TailNum, FlightDate, count(*) AS legs,
                  coalesce(sum(ScheduledElapsedTime), 0) AS block FROM legs GROUP BY ALL)
SELECT Carrier, count(*) AS aircraft_days, median(legs)::DOUBLE AS median_legs,
       median(block)::DOUBLE AS median_block_minutes
FROM days GROUP BY Carrier
"""


def carrier_aircraft_utilization(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per carrier: aircraft-days flown and the median legs and block minutes per aircraft-day.

    Only flights of registered aircraft count (a semi join on the trimmed
    registry tail). Flights reduce to aircraft-days before the per-carrier
    medians, so the second aggregation sees one row per aircraft-day.
    """
    flights = _flights(spark, data_dir, flights, "TailNum", "ScheduledElapsedTime")
    tails = maybe_broadcast(common.planes(spark, data_dir).select(F.trim("TailNum").alias("p_tail")).distinct(),
                            common.dimension_fits_broadcast(spark, data_dir, "plane_registry"))
    legs = flights.join(tails, flights["TailNum"] == tails["p_tail"], "left_semi")
    days = legs.groupBy("Carrier", "TailNum", "FlightDate").agg(
        F.count(F.lit(1)).alias("legs"),
        F.coalesce(F.sum("ScheduledElapsedTime"), F.lit(0)).alias("block"))
    return days.groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("aircraft_days"), F.median("legs").cast("double").alias("median_legs"),
        F.median("block").cast("double").alias("median_block_minutes"))


OVERNIGHT_ARRIVALS_SQL = _published("ScheduledDepTime", "ScheduledArrTime") + """
SELECT Carrier, count(*) AS flights,
       count(*) FILTER (WHERE ScheduledArrTime IS NOT NULL AND ScheduledArrTime < ScheduledDepTime) AS overnight,
       count(*) FILTER (WHERE ScheduledArrTime IS NOT NULL AND ScheduledArrTime < ScheduledDepTime) / count(*) AS share
FROM published GROUP BY Carrier
"""


def carrier_overnight_arrivals(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Published flights per carrier whose scheduled arrival reads earlier than the departure."""
    overnight = F.count_if(F.col("ScheduledArrTime").isNotNull()
                           & (F.col("ScheduledArrTime") < F.col("ScheduledDepTime")))
    out = _flights(spark, data_dir, flights, "ScheduledDepTime", "ScheduledArrTime").groupBy("Carrier").agg(F.count(F.lit(1)).alias("flights"),
                                                           overnight.alias("overnight"))
    return out.withColumn("share", F.col("overnight") / F.col("flights"))


MISSING_ACTUALS_BY_CARRIER_SQL = _published("ActualDepTime", "ActualArrTime") + """
SELECT Carrier, count(*) AS flights, count(*) FILTER (WHERE ActualDepTime IS NULL) AS no_departure,
       count(*) FILTER (WHERE ActualArrTime IS NULL) AS no_arrival,
       count(*) FILTER (WHERE ActualDepTime IS NULL) / count(*) AS no_departure_rate,
       count(*) FILTER (WHERE ActualArrTime IS NULL) / count(*) AS no_arrival_rate
FROM published GROUP BY Carrier
"""


def carrier_missing_actuals(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Published flights per carrier with no actual departure or no actual arrival time."""
    out = _flights(spark, data_dir, flights, "ActualDepTime", "ActualArrTime").groupBy("Carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("ActualDepTime").isNull()).alias("no_departure"),
        F.count_if(F.col("ActualArrTime").isNull()).alias("no_arrival"))
    return out.withColumns({"no_departure_rate": F.col("no_departure") / F.col("flights"),
                            "no_arrival_rate": F.col("no_arrival") / F.col("flights")})


# ---------------------------------------------------------------------------------------------
# Airports and routes
# ---------------------------------------------------------------------------------------------

BUSIEST_AIRPORTS_SQL = _published() + """
, m AS (SELECT code, count(*) FILTER (WHERE dep) AS departures, count(*) FILTER (WHERE NOT dep) AS arrivals FROM (
          SELECT Origin AS code, TRUE AS dep FROM published UNION ALL SELECT Dest, FALSE FROM published)
        WHERE code IS NOT NULL GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY departures + arrivals DESC, code) AS INTEGER) AS position,
       code AS airport_code, departures, arrivals, departures + arrivals AS movements
FROM m ORDER BY position LIMIT 20
"""


def airport_movements(flights: DataFrame) -> DataFrame:
    """Departures and arrivals per non-null airport code, in one pass over the flights."""
    sides = flights.selectExpr("stack(2, Origin, 1, 0, Dest, 0, 1) AS (airport_code, dep, arr)")
    return sides.where(F.col("airport_code").isNotNull()).groupBy("airport_code").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))


def busiest_airports(spark: SparkSession, data_dir: str, top: int = 20, flights: DataFrame | None = None) -> DataFrame:
    """The ``top`` airports by movements (departures plus arrivals), ties by code."""
    moves = airport_movements(_flights(spark, data_dir, flights)).withColumn(
        "movements", F.col("departures") + F.col("arrivals"))
    ranked = moves.orderBy(F.col("movements").desc(), F.col("airport_code").asc()).limit(top)
    w = Window.orderBy(F.col("movements").desc(), F.col("airport_code").asc())
    return ranked.select(F.row_number().over(w).alias("position"), "airport_code", "departures", "arrivals",
                         "movements")


TOP_DELAYED_ROUTES_SQL = _published("ArrDelay") + """
, r AS (SELECT Origin, Dest, count(ArrDelay) AS known, avg(ArrDelay) AS mean_arr_delay FROM published
        WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest HAVING count(ArrDelay) >= 30)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, Origin, Dest) AS INTEGER) AS position,
       Origin, Dest, known, mean_arr_delay
FROM r ORDER BY position LIMIT 20
"""


def most_delayed_routes(spark: SparkSession, data_dir: str, top: int = 20, min_known: int = 30, flights: DataFrame | None = None) -> DataFrame:
    """The ``top`` routes by mean arrival delay among those with ``min_known`` known delays."""
    routes = _flights(spark, data_dir, flights, "ArrDelay").where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()) \
        .groupBy("Origin", "Dest").agg(F.count("ArrDelay").alias("known"),
                                       F.avg("ArrDelay").alias("mean_arr_delay")) \
        .where(F.col("known") >= min_known)
    order = [F.col("mean_arr_delay").desc(), F.col("Origin").asc(), F.col("Dest").asc()]
    ranked = routes.orderBy(*order).limit(top)
    return ranked.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "Origin", "Dest", "known",
                         "mean_arr_delay")


HUB_CONCENTRATION_SQL = _published() + """
, oc AS (SELECT Origin, Carrier, count(*) AS n FROM published WHERE Origin IS NOT NULL GROUP BY Origin, Carrier),
  o AS (SELECT Origin, sum(n) AS departures, count(Carrier) AS carriers FROM oc GROUP BY Origin),
  s AS (SELECT oc.Origin, oc.Carrier, oc.n / o.departures AS sh, o.departures, o.carriers FROM oc JOIN o USING (Origin))
SELECT Origin, CAST(max(departures) AS BIGINT) AS departures, max(carriers) AS carriers, sum(sh * sh) AS hhi,
       arg_min(Carrier, (-sh, Carrier IS NULL, Carrier)) AS top_carrier, max(sh) AS top_share
FROM s GROUP BY Origin
"""


def airport_hub_concentration(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per departure airport: departures, carriers, Herfindahl index and the leading carrier.

    Flights reduce to one row per (airport, carrier) first; the per-airport
    step then sees at most one row per carrier.
    """
    oc = _flights(spark, data_dir, flights).where(F.col("Origin").isNotNull()).groupBy("Origin", "Carrier") \
        .agg(F.count(F.lit(1)).alias("n"))
    dep = F.sum("n").over(Window.partitionBy("Origin"))
    oc = oc.withColumn("departures", dep).withColumn("sh", F.col("n") / F.col("departures"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("Carrier").isNull().alias("isnull"),
                          F.col("Carrier").alias("carrier"), F.col("sh").alias("sh")))
    out = oc.groupBy("Origin").agg(
        F.max("departures").alias("departures"), F.count("Carrier").alias("carriers"),
        F.sum(F.col("sh") * F.col("sh")).alias("hhi"), best.alias("best"))
    return out.select("Origin", "departures", "carriers", "hhi", F.col("best.carrier").alias("top_carrier"),
                      F.col("best.sh").alias("top_share"))


ROUTE_SUMMARY_SQL = _published("Distance", "ArrDelay", "ScheduledElapsedTime") + """
SELECT Origin, Dest, count(*) AS flights, count(DISTINCT Carrier) AS carriers, avg(Distance) AS avg_distance,
       avg(ScheduledElapsedTime) AS avg_scheduled_minutes, median(ArrDelay)::DOUBLE AS median_arr_delay
FROM published WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest
"""


def route_summary(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Per directed route: flights, carriers, mean distance and block time, median arrival delay."""
    means = {"Distance": "avg_distance", "ScheduledElapsedTime": "avg_scheduled_minutes"}
    counted = _flights(spark, data_dir, flights, "ArrDelay", *means).where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()) \
        .groupBy("Origin", "Dest", "Carrier", "ArrDelay").agg(
            F.count(F.lit(1)).alias("n"), *(f(c).alias(f"{name}_{c}") for c in means for name, f in (("sum", F.sum), ("count", F.count))))
    return counted.groupBy("Origin", "Dest").agg(
        F.sum("n").alias("flights"), F.size(F.collect_set("Carrier")).cast("bigint").alias("carriers"),
        *(F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(name) for c, name in means.items()),
        median_of_counted("ArrDelay", "n").alias("median_arr_delay"))


# Longest pause, in days between service dates, that does not end a period of service: a weekly flight is unbroken.
LONGEST_PAUSE_DAYS = 7

ROUTE_SERVICE_PERIODS_SQL = _published() + """
, d AS (SELECT Carrier, Origin, Dest, FlightDate, count(*) AS n FROM published
        WHERE Carrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL),
  g AS (SELECT *, FlightDate - lag(FlightDate) OVER (PARTITION BY Carrier, Origin, Dest ORDER BY FlightDate) AS gap FROM d),
  p AS (SELECT *, count(*) FILTER (WHERE gap > 7) OVER (PARTITION BY Carrier, Origin, Dest ORDER BY FlightDate) AS period FROM g)
SELECT Carrier, Origin, Dest, min(FlightDate) AS first_date, max(FlightDate) AS last_date, count(*) AS active_days,
       CAST(sum(n) AS BIGINT) AS flights, CAST(max(gap) FILTER (WHERE gap > 7) AS INTEGER) AS pause_days
FROM p GROUP BY Carrier, Origin, Dest, period
"""


def route_service_periods(spark: SparkSession, data_dir: str, flights: DataFrame | None = None,
                          longest_pause: int = LONGEST_PAUSE_DAYS) -> DataFrame:
    """The unbroken periods in which each carrier served each directed route.

    Flights are counted per day first, so a route's window holds one row per
    day of service, however many flights it has. A gap of more than
    ``longest_pause`` days begins a new period; pause_days is its length.
    """
    known = F.col("Carrier").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    service = ["Carrier", "Origin", "Dest"]
    days = _flights(spark, data_dir, flights).where(known).groupBy(*service, "FlightDate").agg(F.count(F.lit(1)).alias("n"))
    by_date = Window.partitionBy(*service).orderBy("FlightDate")
    gap = F.date_diff("FlightDate", F.lag("FlightDate").over(by_date))
    days = days.withColumn("pause", F.when(gap > longest_pause, gap))
    return days.withColumn("period", F.count("pause").over(by_date)).groupBy(*service, "period").agg(
        F.min("FlightDate").alias("first_date"), F.max("FlightDate").alias("last_date"), F.count(F.lit(1)).alias("active_days"),
        F.sum("n").alias("flights"), F.max("pause").alias("pause_days")).drop("period")


EN_ROUTE_TIME_GAIN_SQL = _published("DepDelay", "ArrDelay") + """
SELECT Origin, Dest, Carrier, count(*) AS flights, avg(DepDelay - ArrDelay) AS mean_gain,
       CASE WHEN count(*) FILTER (WHERE DepDelay >= 15) > 0
            THEN count(*) FILTER (WHERE DepDelay >= 15 AND ArrDelay < 15) / count(*) FILTER (WHERE DepDelay >= 15) END AS share_recovered
FROM published WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL GROUP BY Origin, Dest, Carrier
"""


def route_en_route_gain(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Minutes made up in the air per route and carrier, and how often a late departure arrives on time."""
    late_dep = F.col("DepDelay") >= LATE_MINUTES
    out = _flights(spark, data_dir, flights, "DepDelay", "ArrDelay").where(F.col("DepDelay").isNotNull() & F.col("ArrDelay").isNotNull()) \
        .groupBy("Origin", "Dest", "Carrier").agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg(F.col("DepDelay") - F.col("ArrDelay")).alias("mean_gain"),
            F.count_if(late_dep & (F.col("ArrDelay") < LATE_MINUTES)).alias("recovered"),
            F.count_if(late_dep).alias("late_departures"))
    return out.select("Origin", "Dest", "Carrier", "flights", "mean_gain",
                      F.when(F.col("late_departures") > 0,
                             F.col("recovered") / F.col("late_departures")).alias("share_recovered"))


# ---------------------------------------------------------------------------------------------
# Bounded-memory summaries
# ---------------------------------------------------------------------------------------------

def carrier_approx_median_delay(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Known departure delays and an approximate median delay per carrier (1% rank error at most)."""
    return approx_quantiles(_flights(spark, data_dir, flights, "DepDelay"), ["Carrier"], "DepDelay", [0.5], ["approx_median_dep_delay"])


def airport_approx_delay_quantiles(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Known departure delays and approximate 50th, 90th and 99th percentile per departure airport."""
    return approx_quantiles(_flights(spark, data_dir, flights, "DepDelay"), ["Origin"], "DepDelay", [0.5, 0.9, 0.99],
                            ["p50", "p90", "p99"])


def carrier_approx_distinct_tails(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Flights and an estimate of distinct aircraft per carrier."""
    return approx_distinct(_flights(spark, data_dir, flights, "TailNum"), ["Carrier"], "TailNum", "approx_tails")


# Heavy-route report parameters: share threshold and allowed count error, as fractions of all routed flights.
HEAVY_ROUTE_PHI = 0.002
HEAVY_ROUTE_EPS = 0.0005

APPROX_ROUTE_HEAVY_HITTERS_SQL = _published() + """
SELECT Origin, Dest, est_flights FROM (
  SELECT Origin, Dest, count(*) AS est_flights, sum(count(*)) OVER () AS n FROM published
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Origin, Dest)
WHERE est_flights >= 0.002 * n
"""


def route_heavy_hitters(spark: SparkSession, data_dir: str, phi: float = HEAVY_ROUTE_PHI, flights: DataFrame | None = None) -> DataFrame:
    """Every route carrying at least ``phi`` of all flights with both airports known, with its count."""
    return heavy_hitters(_flights(spark, data_dir, flights), ["Origin", "Dest"], phi)


CARRIER_DELAY_CAUSES_SQL = _published("DepDelay", "ArrDelay") + """
SELECT Carrier, CAST(year(FlightDate) AS INTEGER) AS Year, CAST(month(FlightDate) AS INTEGER) AS Month,
       count(*) FILTER (WHERE ArrDelay >= 15) AS late_arrivals,
       count(*) FILTER (WHERE ArrDelay >= 15 AND DepDelay >= 15) AS departed_late,
       count(*) FILTER (WHERE ArrDelay >= 15 AND DepDelay < 15) AS lost_en_route,
       count(*) FILTER (WHERE ArrDelay >= 15 AND DepDelay IS NULL) AS cause_unknown
FROM published GROUP BY ALL
"""


def carrier_delay_causes(spark: SparkSession, data_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Late arrivals per carrier and month, split by whether the delay was carried from the gate.

    departed_late: the flight also left 15 or more minutes late; lost_en_route:
    it left on time and lost the time in the air; cause_unknown: no departure
    delay is known. The three add up to late_arrivals.
    """
    df = _flights(spark, data_dir, flights, "DepDelay", "ArrDelay").withColumns({"Year": F.year("FlightDate"), "Month": F.month("FlightDate")})
    late = F.col("ArrDelay") >= LATE_MINUTES
    return df.groupBy("Carrier", "Year", "Month").agg(
        F.count_if(late).alias("late_arrivals"),
        F.count_if(late & (F.col("DepDelay") >= LATE_MINUTES)).alias("departed_late"),
        F.count_if(late & (F.col("DepDelay") < LATE_MINUTES)).alias("lost_en_route"),
        F.count_if(late & F.col("DepDelay").isNull()).alias("cause_unknown"))
