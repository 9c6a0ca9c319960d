"""What the operations dashboard reads: finished figures for every filter, and all its reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.metrics import LATE_MINUTES, median_of_counted, on_time_rate
from tarmac.plans import common, reports
from tarmac.plans.star import published_sql, stored_star, stored_table
from tarmac.session import run_folder
from tarmac.sources.io import read_table, write_table

FILTERS = {"Year": "by_year", "Carrier": "by_carrier", "Origin": "by_origin"}

DASHBOARD_CUBE_SQL = f"""
WITH d AS (SELECT *, CAST(year(FlightDate) AS INTEGER) AS Year FROM ({published_sql('TailNum', 'DepDelay', 'ArrDelay')}))
SELECT grouping(Year) = 0 AS by_year, grouping(Carrier) = 0 AS by_carrier, grouping(Origin) = 0 AS by_origin,
       Year, Carrier, Origin, count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
       CASE WHEN count(ArrDelay) > 0 THEN count(*) FILTER (WHERE ArrDelay < {LATE_MINUTES}) / count(ArrDelay) END AS on_time_rate,
       median(DepDelay)::DOUBLE AS median_dep_delay
FROM d GROUP BY CUBE (Year, Carrier, Origin)
"""


def cube_figures(flights: DataFrame) -> DataFrame:
    """Flights, distinct aircraft, on-time rate and median departure delay for every choice of the filters.

    Each flight counts twice, once under its delay and once under its aircraft.
    These counts are made for each year, carrier and airport, and only they
    are added up for the choices that leave a filter open. So the flights are
    read once, medians and distinct counts stay exact, and no group ever
    gathers more than its different delays.
    """
    known, late = F.col("ArrDelay").isNotNull().cast("int"), (F.coalesce("ArrDelay", F.lit(0)) >= LATE_MINUTES).cast("int")
    flights = flights.withColumns({"Year": F.year("FlightDate"), "known": known, "late": late})
    sides = flights.select(*FILTERS, F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("DepDelay").alias("delay"), F.lit(None).cast("string").alias("tail"), "known", "late"),
        F.struct(F.lit(0).alias("n"), F.lit(None).cast("int").alias("delay"), F.col("TailNum").alias("tail"),
                 F.lit(0).alias("known"), F.lit(0).alias("late")))).alias("x")).select(*FILTERS, "x.*")
    sums = [F.sum(c).alias(c) for c in ("n", "known", "late")]
    counted = sides.groupBy(*FILTERS, "delay", "tail").agg(*sums)
    choices = [list(c) for size in range(len(FILTERS) + 1) for c in combinations(FILTERS, size)]
    keys = [*FILTERS, "delay", "tail"]
    open_too = counted.groupingSets([[F.col(c) for c in (*choice, "delay", "tail")] for choice in choices], *keys) \
        .agg(*sums, *((F.grouping(c) == 0).alias(flag) for c, flag in FILTERS.items()))
    out = open_too.groupBy(*FILTERS.values(), *FILTERS).agg(
        F.sum("n").alias("flights"), F.count("tail").alias("aircraft"), F.sum("known").alias("known"), F.sum("late").alias("late"),
        median_of_counted("delay", "n").alias("median_dep_delay"))
    return out.select(*FILTERS.values(), *FILTERS, "flights", "aircraft",
                      on_time_rate(F.col("known"), F.col("late")).alias("on_time_rate"), "median_dep_delay")


def dashboard_cube(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the dashboard's figures for every choice of year, carrier and departure airport, and return them."""
    flights = common.published_rows(spark, data_dir, ["TailNum", "DepDelay", "ArrDelay"])
    return stored_table(cube_figures(flights), output, "dashboard_cube")


# The dashboard's reports, each computed from the stored star tables alone.
REPORTS: dict[str, Callable[[SparkSession, dict[str, DataFrame]], DataFrame]] = {
    "median_delay": lambda s, t: reports.overall_median_delay(s, "", flights=t["flights"]),
    "carrier_share_median_delay": lambda s, t: reports.carrier_share_and_median_delay(
        s, "", flights=t["flights"], carriers=t["carriers"]),
    "market_share_by_month": lambda s, t: reports.monthly_market_share(s, "", flights=t["flights"]),
    "punctuality_by_carrier": lambda s, t: reports.carrier_punctuality(s, "", flights=t["flights"]),
    "punctuality_by_airport": lambda s, t: reports.airport_departure_punctuality(s, "", flights=t["flights"]),
    "route_summary": lambda s, t: reports.route_summary(s, "", flights=t["flights"]),
    "fleet_usage_by_tail": lambda s, t: reports.tail_fleet_usage(s, "", flights=t["flights"]),
    "fleet_usage_by_model": lambda s, t: reports.model_fleet_usage(s, "", enriched=t["flights_enriched"]),
    "airport_delay_map": lambda s, t: reports.airport_delay_map(s, "", flights=t["flights"], airports=t["airports"]),
    "daily_operations_summary": lambda s, t: reports.daily_operations(s, "", flights=t["flights"]),
}

REFRESH_DASHBOARD_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, CAST({total} AS BIGINT) AS flights FROM ({sql}) x"
    for name, total, sql in (
        ("median_delay", "NULL", reports.MEDIAN_DELAY_SQL),
        ("carrier_share_median_delay", "sum(flights)", reports.CARRIER_SHARE_MEDIAN_DELAY_SQL),
        ("market_share_by_month", "sum(flights)", reports.MARKET_SHARE_BY_MONTH_SQL),
        ("punctuality_by_carrier", "sum(flights)", reports.PUNCTUALITY_BY_CARRIER_SQL),
        ("punctuality_by_airport", "sum(departures)", reports.PUNCTUALITY_BY_AIRPORT_SQL),
        ("route_summary", "sum(flights)", reports.ROUTE_SUMMARY_SQL),
        ("fleet_usage_by_tail", "sum(flights)", reports.FLEET_USAGE_BY_TAIL_SQL),
        ("fleet_usage_by_model", "sum(flights)", reports.FLEET_USAGE_BY_MODEL_SQL),
        ("airport_delay_map", "sum(departures)", reports.AIRPORT_DELAY_MAP_SQL),
        ("daily_operations_summary", "sum(flights)", reports.DAILY_OPERATIONS_SUMMARY_SQL),
    ))


def refresh_dashboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build and store the star tables, then every report of the dashboard from them.

    ``output`` receives the five tables under ``star`` and one table per report
    under ``reports``. A rerun, also one after a stop in the middle, replaces them
    all. Returns each report's name, stored rows and the flights they add up to.
    """
    output = output or run_folder(spark, "dashboard")
    tables = stored_star(spark, data_dir, f"{output}/star")
    totals = []
    for name, report in REPORTS.items():
        write_table(report(spark, tables), f"{output}/reports/{name}")
        stored = read_table(spark, f"{output}/reports/{name}")
        count = next((c for c in ("flights", "departures") if c in stored.columns), None)
        totals.append(stored.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count"),
                                 (F.sum(count) if count else F.lit(None)).cast("bigint").alias("flights")))
    return reduce(DataFrame.unionByName, totals)
