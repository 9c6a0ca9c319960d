"""Past states of the published flights: what was known when a month closed, and every version of a flight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.metrics import LATE_MINUTES, on_time_rate
from tarmac.operators.quality import keep_best
from tarmac.plans import common
from tarmac.plans.airline import FLIGHT_KEY, PUBLISHED_COLUMNS, published_projection
from tarmac.plans.star import CLEAN_FLIGHTS_SQL, stored_table

_KEY = ", ".join(FLIGHT_KEY)
_REST = [c for c in PUBLISHED_COLUMNS if c not in FLIGHT_KEY]

MONTH_END_RESTATEMENT_SQL = f"""
WITH c AS (SELECT {_KEY}, ArrDelay, landed_at,
                  landed_at < CAST(date_trunc('month', FlightDate) + INTERVAL 1 MONTH AS TIMESTAMP) AS early
           FROM ({CLEAN_FLIGHTS_SQL}) x),
  f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY landed_at DESC, ArrDelay DESC NULLS LAST) = 1),
  e AS (SELECT * FROM c WHERE early QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY landed_at DESC, ArrDelay DESC NULLS LAST) = 1)
SELECT CAST(year(f.FlightDate) AS INTEGER) AS Year, CAST(month(f.FlightDate) AS INTEGER) AS Month,
       count(e.early) AS first_flights, count(*) AS final_flights,
       count(*) FILTER (WHERE e.ArrDelay < {LATE_MINUTES}) / nullif(count(e.ArrDelay), 0) AS first_on_time_rate,
       count(*) FILTER (WHERE f.ArrDelay < {LATE_MINUTES}) / nullif(count(f.ArrDelay), 0) AS final_on_time_rate,
       count(*) FILTER (WHERE e.early AND e.ArrDelay IS DISTINCT FROM f.ArrDelay) AS revised
FROM f LEFT JOIN e ON {' AND '.join(f'f.{c} IS NOT DISTINCT FROM e.{c}' for c in FLIGHT_KEY)}
GROUP BY 1, 2
"""


def restated_months(clean: DataFrame) -> DataFrame:
    """Each month's flights and on-time rate when it closed and now, and the flights whose arrival delay changed.

    A month closes at midnight UTC at its end. Both states of a flight come from
    one grouping of its rows: the last row to land, and the last to land in
    time. Rows that landed together are told apart by the greater delay.
    """
    closed = F.unix_micros("landed_at") < F.unix_date(F.date_add(F.last_day("FlightDate"), 1)).cast("long") * 86_400_000_000
    row = F.struct("landed_at", "ArrDelay")
    flights = clean.groupBy(*FLIGHT_KEY).agg(F.max(F.when(closed, row)).alias("first"), F.max(row).alias("final"))

    def rate(state: str) -> Column:
        delay = F.col(f"{state}.ArrDelay")
        return on_time_rate(F.count(delay), F.count_if(delay >= LATE_MINUTES)).alias(f"{state}_on_time_rate")

    changed = F.col("first").isNotNull() & ~F.col("first.ArrDelay").eqNullSafe(F.col("final.ArrDelay"))
    return flights.groupBy(F.year("FlightDate").alias("Year"), F.month("FlightDate").alias("Month")).agg(
        F.count("first").alias("first_flights"), F.count(F.lit(1)).alias("final_flights"), rate("first"), rate("final"),
        F.count_if(changed).alias("revised"))


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's published figures moved after the month closed."""
    return restated_months(common.clean_flight_rows(spark, data_dir))


FLIGHT_HISTORY_SQL = f"""
WITH c AS (SELECT {', '.join(PUBLISHED_COLUMNS)}, landed_at FROM ({CLEAN_FLIGHTS_SQL}) x
           QUALIFY row_number() OVER (PARTITION BY {_KEY}, landed_at ORDER BY {', '.join(f'{c} NULLS LAST' for c in _REST)}) = 1),
  v AS (SELECT *, lag(landed_at) OVER w IS NULL OR ({', '.join(_REST)}) IS DISTINCT FROM
                  ({', '.join(f'lag({c}) OVER w' for c in _REST)}) AS changed
        FROM c WINDOW w AS (PARTITION BY {_KEY} ORDER BY landed_at))
SELECT {', '.join(PUBLISHED_COLUMNS)}, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY {_KEY} ORDER BY landed_at) AS valid_to
FROM v WHERE changed
"""


def flight_versions(clean: DataFrame) -> DataFrame:
    """Every version a flight has had, with the time from which and until which it was the published one.

    Of rows that landed at the same instant the first by the other columns
    counts. A row that changes nothing is no new version. valid_to is null for
    the version that still holds. All rows of a flight are brought together
    once, and every step reads them in that place and order.
    """
    rows = keep_best(published_projection(clean).repartition(*FLIGHT_KEY), [*FLIGHT_KEY, "landed_at"], [F.col(c).asc_nulls_last() for c in _REST])
    by_landing = Window.partitionBy(*FLIGHT_KEY).orderBy("landed_at")
    state = F.struct(*_REST)
    rows = rows.withColumn("__before", F.lag(state).over(by_landing)).where(~state.eqNullSafe(F.col("__before")))
    return rows.select(*PUBLISHED_COLUMNS, F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_landing).alias("valid_to"))


def flight_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store the audit trail of the published flights and return it."""
    return stored_table(flight_versions(common.clean_flight_rows(spark, data_dir)), output, "flight_history")
