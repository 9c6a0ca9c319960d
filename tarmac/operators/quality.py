"""Row filters, deduplication, top-row-per-key and the row cap."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows with a value in every listed column; fails naming an absent column."""
    absent = [c for c in cols if c not in df.columns]
    if absent:
        raise ValueError(f"missing required column(s): {', '.join(absent)}")
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def reject_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` is null or equals one of the placeholder ``values``."""
    c = F.col(col)
    return df.where(c.isNotNull() & ~c.isin(list(values)))


def require_length(df: DataFrame, col: str, minimum: int) -> DataFrame:
    """Keep rows whose ``col`` has at least ``minimum`` characters; nulls go."""
    return df.where(F.length(col) >= minimum)


def require_range(df: DataFrame, col: str, low: Column | int, high: Column | int) -> DataFrame:
    """Keep rows with ``low <= col <= high`` (bounds may be expressions); nulls go."""
    return df.where(F.col(col).between(low, high))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str | None = None) -> DataFrame:
    """One whole row per key: the one with the greatest ``order_col``.

    Null keys compare equal. Ties on ``order_col`` are broken by the other
    columns in table order (greater first, nulls last), so the survivor is
    repeatable. Without ``order_col`` the survivor is simply the greatest row
    by those columns.

    Written as ``row_number() == 1`` over the key: Spark then keeps only the
    top row per key inside each map task before the shuffle (a partial group
    limit), so a key repeated across many partitions, however hot, sends at
    most one row per task.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = ([order_col] if order_col else []) + [c for c in rest if c != order_col]
    if not ordered:
        return df.dropDuplicates(list(keys))
    return keep_best(df, keys, [F.col(c).desc_nulls_last() for c in ordered])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One whole row per key: the one with the smallest ``order_col`` (ties: smallest other columns, nulls first)."""
    rest = [c for c in df.columns if c not in keys and c != order_col]
    return keep_best(df, keys, [F.col(c).asc_nulls_first() for c in [order_col, *rest]])


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per business key, null keys equal; the survivor is repeatable."""
    return latest_per_key(df, keys)


def keep_best(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Top row per key under ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def cap_rows(df: DataFrame, n: int | None, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep at most ``n`` rows (all when ``n`` is None); the first ``n`` by ``order_by`` when it is given.

    Without an order any ``n`` rows qualify, and no single task gathers
    them: each row's partition and position come from
    ``monotonically_increasing_id``, a grouped count gives the rows per input
    partition (one small row each), a running sum over those counts gives
    each partition its quota, and rows past their partition's quota are
    filtered out where they are. The result has exactly ``min(n, rows)`` rows:
    the input is stored in the checkpoint folder first, so that counting and
    filtering see the same partitions.
    """
    if n is None:
        return df
    if order_by:
        return df.orderBy(*order_by).limit(n)
    cols = df.columns
    tagged = df.withColumn("__mid", F.monotonically_increasing_id()).withColumns({
        "__pid": F.shiftright("__mid", 33),
        "__pos": F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    quota = counts.select("__pid", F.greatest(F.lit(0), F.least(F.col("__n"), F.lit(n) - before)).alias("__quota"))
    # One quota row per input partition: its size is bounded by the partition count, not the data.
    kept = tagged.join(F.broadcast(quota), "__pid").where(F.col("__pos") < F.col("__quota"))
    return kept.select(*cols)
