"""Schema conformance: names, missing columns, projections, casts and the load stamp.

All choices depend on the input's column names only, so they are made while
the plan is built; nothing here runs a Spark job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.numeric import truncated_int

INGESTION_COLUMN = "ingestion_ts_utc"
_INT_TYPES = {"int", "integer"}


def _case_sensitive(df: DataFrame) -> bool:
    return str(df.sparkSession.conf.get("spark.sql.caseSensitive", "false")).lower() == "true"


def _present(df: DataFrame) -> set[str]:
    """Column names as Spark resolves them: folded to lower case unless the session is case-sensitive."""
    return set(df.columns) if _case_sensitive(df) else {c.lower() for c in df.columns}


def _key(df: DataFrame, name: str) -> str:
    return name if _case_sensitive(df) else name.lower()


def rename_columns(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename source columns to canonical names; absent sources are skipped.

    ``aliases`` maps a source name to its canonical name; several sources may
    share one. Source names compare exactly, case included. When more than one
    candidate is present, a column already named canonically (in any case, as
    Spark resolves it) wins, then the first alias in mapping order; the others
    are left as they are.
    """
    present = set(df.columns)
    chosen: dict[str, str] = {}
    for target in dict.fromkeys(aliases.values()):
        sources = {src for src, dest in aliases.items() if dest == target}
        if any(_key(df, c) == _key(df, target) and (c == target or c not in sources) for c in df.columns):
            continue
        for source, dest in aliases.items():
            if dest == target and source in present and source not in chosen:
                chosen[source] = target
                break
    if not chosen:
        return df
    return df.select(*[F.col(c).alias(chosen.get(c, c)) for c in df.columns])


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each absent column as a null of the given type.

    Presence follows Spark's name resolution, so a column differing only in
    case is kept with its values rather than overwritten with nulls.
    """
    resolved = _present(df)
    missing = {name: F.lit(None).cast(t) for name, t in types.items() if _key(df, name) not in resolved}
    return df.withColumns(missing) if missing else df


def select_columns(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Ordered projection. Lenient skips absent columns; strict fails naming them."""
    if strict:
        absent = [c for c in cols if c not in df.columns]
        if absent:
            raise ValueError(f"missing required column(s): {', '.join(absent)}")
        return df.select(*cols)
    return df.select(*[c for c in cols if c in df.columns])


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    present = [c for c in cols if c in df.columns]
    return df.drop(*present) if present else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns that exist.

    Integer targets go through ``truncated_int``: text such as ``'NA'`` is
    null and ``'12.7'`` is 12, in any ANSI mode. Other targets use ``try_cast``.
    """
    casts: dict[str, Column] = {}
    for name, t in types.items():
        if name in df.columns:
            casts[name] = truncated_int(name) if t.lower() in _INT_TYPES else F.col(name).try_cast(t)
    return df.withColumns(casts) if casts else df


def first_available(df: DataFrame, name: str, candidates: Sequence[str],
                    fallback: Callable[[DataFrame], Column], cast: str | None = "int") -> DataFrame:
    """Set ``name`` from the first candidate column that exists, else from ``fallback(df)``.

    The choice is made once for the whole table from its header, not row by
    row: a null in an existing candidate stays null.
    """
    for candidate in candidates:
        if candidate in df.columns:
            value = F.col(candidate)
            if cast in _INT_TYPES:
                value = truncated_int(value)
            elif cast is not None:
                value = value.try_cast(cast)
            return df.withColumn(name, value)
    return df.withColumn(name, fallback(df))


def date_parts(df: DataFrame, col: str, names: Sequence[str] = ("Year", "Month", "DayOfMonth", "DayOfWeek")
               ) -> DataFrame:
    """Add year, month, day of month and day of week (Sunday is 1) of date ``col``.

    Existing columns with those names are replaced in place.
    """
    year, month, day, weekday = names
    return df.withColumns({year: F.year(col), month: F.month(col), day: F.dayofmonth(col),
                           weekday: F.dayofweek(col)})


def stamp_ingestion(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Append ``ingestion_ts_utc``: ``at`` if given, else the query's start instant."""
    value = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumn(INGESTION_COLUMN, value)
