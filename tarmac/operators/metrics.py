"""Dashboard measures as grouped aggregations.

Every measure here aggregates with a map-side partial step, so a hot group
(one carrier holding a large part of all flights) is combined inside each
input task before the shuffle. Shares divide by totals taken over the small
aggregated result, never over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATE_MINUTES = 15


def _as_list(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def on_time_rate(known: Column, late: Column) -> Column:
    """(known - late) / known, null when known is 0."""
    return F.when(known > 0, (known - late) / known)


def median_of_counted(col: str, count: str) -> Column:
    """Exact median of ``col`` where each row stands for ``count`` equal ones, as a double.

    Delays take few values, so counting rows per group and delay first leaves
    little to gather, and the counting stays a hash aggregation however many
    groups there are.
    """
    return F.percentile(col, F.lit(0.5), F.col(count)).cast("double")


def median_delay(df: DataFrame, col: str = "DepDelay", by: str | Sequence[str] = (),
                 approx_accuracy: int | None = None) -> DataFrame:
    """Median of the non-null values of ``col`` per group, as a double.

    Exact by default: the middle value, or the mean of the two middle ones.
    With ``approx_accuracy`` a bounded-memory quantile sketch is used instead,
    which returns one of the values (rank error about 1/accuracy).
    """
    groups = _as_list(by)
    if approx_accuracy:
        med = F.percentile_approx(col, 0.5, approx_accuracy).cast("double")
        return df.groupBy(*groups).agg(med.alias(f"median_{col}"), F.count(col).alias("known"))
    counted = df.groupBy(*groups, col).agg(F.count(F.lit(1)).alias("__rows"), F.count(col).alias("__known"))
    return counted.groupBy(*groups).agg(median_of_counted(col, "__rows").alias(f"median_{col}"),
                                        F.coalesce(F.sum("__known"), F.lit(0)).alias("known"))


def total_of(counts: DataFrame, col: str) -> Column:
    """The sum of ``col`` over all rows of an aggregated table, as a value that every row can use.

    Each task adds up its own rows first, so that no task sees all groups.
    """
    return counts.agg(F.sum(col)).scalar()


def market_share(df: DataFrame, by: str | Sequence[str] = "Carrier", within: Sequence[str] = (),
                 count_name: str = "flights") -> DataFrame:
    """Rows per group and their fraction of all rows (or of rows sharing ``within``).

    A null group value forms its own group. The totals are taken over the
    aggregated groups, which are few.
    """
    groups = list(within) + [c for c in _as_list(by) if c not in within]
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*within))
    return counts.withColumn("share", F.col(count_name) / total)


def punctuality(df: DataFrame, by: str | Sequence[str], col: str = "ArrDelay",
                late_from: int = LATE_MINUTES, count_name: str = "flights") -> DataFrame:
    """Rows, rows with a known delay, late rows (delay >= ``late_from``) and on-time rate."""
    known = F.count(col)
    late = F.count_if(F.col(col) >= late_from)
    out = df.groupBy(*_as_list(by)).agg(
        F.count(F.lit(1)).alias(count_name), known.alias("known"), late.alias("late"))
    return out.withColumn("on_time_rate", on_time_rate(F.col("known"), F.col("late")))


def fleet_usage(df: DataFrame, by: str | Sequence[str] = "TailNum") -> DataFrame:
    """Flights, distinct active days, total miles and scheduled block minutes per group."""
    return df.groupBy(*_as_list(by)).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_distinct("FlightDate").alias("active_days"),
        F.sum("Distance").cast("bigint").alias("total_distance"),
        F.sum("ScheduledElapsedTime").cast("bigint").alias("scheduled_minutes"),
    )


def drill_down(df: DataFrame, equals: dict | None = None, within: dict | None = None,
               ranges: dict | None = None) -> DataFrame:
    """AND of equality, set and inclusive range conditions; a null fails its condition.

    ``equals`` maps a column to a value, ``within`` to a collection of values,
    ``ranges`` to ``(low, high)`` where either bound may be None for open.
    Filters on stored columns reach the Parquet reader as pushed filters.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) <= F.lit(hi))
    return df.where(cond)
