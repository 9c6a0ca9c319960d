"""Bounded-memory summaries of the fact: quantile sketches, distinct-count sketches, heavy routes.

Each runs as an ordinary grouped aggregation whose per-group state is a
fixed-size sketch (Greenwald-Khanna for quantiles, HyperLogLog++ for distinct
counts), merged map-side before the shuffle, so a hot group costs no more
memory than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.metrics import total_of

# Quantile sketch accuracy: rank error at most 1/accuracy of the group's values.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, by: Sequence[str], col: str, quantiles: Sequence[float],
                     names: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count of non-null ``col`` (``known``) and approximate quantiles per group.

    Each returned quantile is one of the group's values; quantiles of one group
    never decrease with ``q``. Null when the group has no values.
    """
    sketch = F.percentile_approx(col, list(quantiles), accuracy).alias("__q")
    out = df.groupBy(*by).agg(F.count(col).alias("known"), sketch)
    return out.select(*by, "known", *[F.col("__q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def approx_distinct(df: DataFrame, by: Sequence[str], col: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count (``flights``) and an approximate number of distinct ``col`` values per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("flights"),
                               F.approx_count_distinct(col, rsd).cast("double").alias(name))


def heavy_hitters(df: DataFrame, cols: Sequence[str], phi: float, count_name: str = "est_flights") -> DataFrame:
    """Every group of ``cols`` holding at least ``phi`` of the rows, with its count.

    Rows with a null in ``cols`` are not counted. The per-group counts come
    from a hash aggregation combined map-side (its memory is bounded by the
    distinct groups each task sees, spilling past that), and they are exact,
    which meets any error allowance; the threshold is applied to the small
    aggregated table.
    """
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    counts = df.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))
    return counts.where(F.col(count_name) >= F.lit(phi) * total_of(counts, count_name))
