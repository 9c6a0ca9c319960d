"""Cleaning of codes and names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import as_col

# Placeholder names that mean "no name" in the carrier dumps; matched exactly, case included.
NULL_NAME_TOKENS = ("NULL", "N/A", "")


def normalize_code(col: str | Column, trim: bool = True, upper: bool = True) -> Column:
    """Key normalization: strip spaces at both ends and upper-case.

    Only the space character is trimmed, as Spark's ``trim`` does; tabs stay.
    """
    c = as_col(col)
    if trim:
        c = F.trim(c)
    if upper:
        c = F.upper(c)
    return c


def strip_code(col: str | Column, fold_case: bool = False) -> Column:
    """Delete every character outside A-Z and 0-9.

    By default the match is case-sensitive, so lower-case letters vanish
    (``c12`` gives ``12``). With ``fold_case`` the code is upper-cased first.
    """
    c = as_col(col)
    if fold_case:
        c = F.upper(c)
    return F.regexp_replace(c, "[^A-Z0-9]", "")


def null_tokens(col: str | Column, tokens: Iterable[str] = NULL_NAME_TOKENS) -> Column:
    """Null out values equal to one of ``tokens`` (exact, case-sensitive)."""
    c = as_col(col)
    return F.when(~c.isin(list(tokens)), c)


def collapse_whitespace(col: str | Column) -> Column:
    """Replace every run of whitespace (space, tab, line breaks) by one space."""
    return F.regexp_replace(as_col(col), r"\s+", " ")
