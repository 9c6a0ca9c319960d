"""Tolerant numeric conversion."""

from __future__ import annotations

from pyspark.sql import Column

from tarmac.functions._util import as_col


def truncated_int(col: str | Column) -> Column:
    """Read a value as a number and truncate it toward zero to an int.

    Text is trimmed of spaces; ``'NA'``, ``''``, NaN, infinities and values out
    of int range give null. The result is the same with ANSI mode on or off.
    """
    return as_col(col).try_cast("double").try_cast("int")
