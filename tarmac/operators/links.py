"""Joins from facts to dimensions, and traversal of the links between them.

Dimension sides are broadcast only when a bounded count proves them small
(``fits_broadcast``); past that bound Spark's shuffle joins take over, so the
same code holds when a registry grows with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import broadcast_byte_limit, broadcast_row_limit


# Spark's default size of data it knows nothing about, such as rows made in the program.
UNKNOWN_BYTES = 2 ** 63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own estimate of the size of ``df``, from its file sizes and columns; 0 when it has none."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 0 if size >= UNKNOWN_BYTES else size


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and its estimated size is within the byte limit.

    Counts at most ``max_rows + 1`` rows, so the check stops early on a large
    side. The bounds default to ``spark.tarmac.broadcast.maxRows`` and
    ``spark.tarmac.broadcast.maxBytes``.
    """
    if estimated_bytes(df) > broadcast_byte_limit(df.sparkSession):
        return False
    limit = max_rows if max_rows is not None else broadcast_row_limit(df.sparkSession)
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, broadcast: bool | str = "auto") -> DataFrame:
    """Hint a broadcast: always (True), never (False), or after a size check ("auto")."""
    if broadcast == "auto":
        broadcast = fits_broadcast(df)
    return F.broadcast(df) if broadcast else df


def _dimension_side(dim: DataFrame, dim_key: str, columns: Mapping[str, str], key_alias: str,
                    trim_key: bool = True) -> DataFrame:
    key = F.trim(F.col(dim_key)) if trim_key else F.col(dim_key)
    return dim.select(key.alias(key_alias), *[F.col(src).alias(dst) for src, dst in columns.items()])


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: Mapping[str, str],
           broadcast: bool | str = "auto", trim_key: bool = True) -> DataFrame:
    """Left join ``fact`` to ``dim`` where ``fact_key`` equals the space-trimmed ``dim_key``.

    ``columns`` maps dimension columns to the names they take on the fact.
    Null keys never match; unmatched facts keep null attributes; a key repeated
    in the dimension repeats the fact once per match. The dimension key is not
    kept.
    """
    alias = f"__key_{fact_key}"
    side = maybe_broadcast(_dimension_side(dim, dim_key, columns, alias, trim_key), broadcast)
    return fact.join(side, fact[fact_key] == side[alias], "left").drop(alias)


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str,
                 roles: Sequence[tuple[str, Mapping[str, str]]], broadcast: bool | str = "auto") -> DataFrame:
    """Join one dimension once per role, e.g. origin and destination airport.

    ``roles`` lists ``(fact_key, {dim column: role-specific name})``. The size
    check runs once for all roles.
    """
    if broadcast == "auto":
        broadcast = fits_broadcast(dim)
    for fact_key, columns in roles:
        fact = lookup(fact, dim, fact_key, dim_key, columns, broadcast=broadcast)
    return fact


def lookup_using(fact: DataFrame, dim: DataFrame, key: str, columns: Mapping[str, str],
                 broadcast: bool | str = "auto") -> DataFrame:
    """Left join on a key both sides name alike (dimension key space-trimmed), keeping fact column order."""
    return lookup(fact, dim, key, key, columns, broadcast=broadcast)


def follow_link(source: DataFrame, target: DataFrame, source_key: str, target_key: str,
                trim_source: bool = False, trim_target: bool = False,
                broadcast: bool | str = "auto") -> DataFrame:
    """Target rows linked to at least one source row, each exactly once.

    A left semi join: ``target[target_key] == source[source_key]`` (optionally
    space-trimmed on either side). Chain calls for more hops. The distinct
    source keys are broadcast when their count is proven small.
    """
    skey = F.trim(F.col(source_key)) if trim_source else F.col(source_key)
    keys = source.select(skey.alias("__link")).where(F.col("__link").isNotNull()).distinct()
    keys = maybe_broadcast(keys, broadcast)
    tkey = F.trim(target[target_key]) if trim_target else target[target_key]
    return target.join(keys, tkey == keys["__link"], "left_semi")


@dataclass(frozen=True)
class Link:
    """One many-to-one link from a fact column to a dimension key, with the attributes to resolve."""

    fact_key: str
    dimension: DataFrame
    dim_key: str
    columns: Mapping[str, str]
    broadcast: bool | str = "auto"


def object_view(fact: DataFrame, links: Sequence[Link]) -> DataFrame:
    """Resolve every listed attribute of each link on the chosen fact rows (left joins)."""
    for link in links:
        fact = lookup(fact, link.dimension, link.fact_key, link.dim_key, link.columns, broadcast=link.broadcast)
    return fact
