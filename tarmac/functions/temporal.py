"""Epoch microseconds, clock times on dummy dates, and durations.

Raw flight dumps store the flight date as Unix microseconds and each clock
time as microseconds since 1970 of that time on a dummy day (1899-12-30).
Everything here is integer arithmetic on UTC values, so results do not depend
on the session time zone, and negative epochs floor correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions._util import as_col

DAY_MICROS = 86_400_000_000
SECOND_MICROS = 1_000_000


def epoch_date(micros: str | Column) -> Column:
    """UTC calendar date of Unix microseconds; -1 gives 1969-12-31."""
    us = as_col(micros)
    days = F.call_function("div", us - F.pmod(us, F.lit(DAY_MICROS)), F.lit(DAY_MICROS)).cast("int")
    return F.date_from_unix_date(days)


def time_of_day_seconds(micros: str | Column) -> Column:
    """Whole seconds since UTC midnight of a microsecond value; its day is ignored.

    Sub-second parts are dropped. A legacy HHMM integer such as 1445 is read
    as microseconds and so gives 0.
    """
    us = as_col(micros)
    return F.floor(F.pmod(us, F.lit(DAY_MICROS)) / F.lit(SECOND_MICROS)).cast("int")


def clock_on_date(date: str | Column, seconds: str | Column, day_offset: str | Column | int = 0) -> Column:
    """A ``timestamp_ntz`` at ``seconds`` past midnight of ``date`` plus ``day_offset`` days."""
    d = as_col(date)
    offset = F.lit(day_offset) if isinstance(day_offset, int) else as_col(day_offset)
    day_start = F.date_add(d, offset).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", as_col(seconds), day_start)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole seconds from ``start`` to ``end`` (timestamps), truncated toward zero."""
    return (as_col(end) - as_col(start)).cast("interval second").cast("bigint")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed whole minutes from ``start`` to ``end``, truncated toward zero; null if either is null.

    Uses the difference of the two values, not calendar arithmetic, so daylight
    saving changes of the session zone never enter: 02:30 to 03:30 is 60.
    """
    secs = seconds_between(start, end)
    return ((secs - secs % 60) / 60).cast("int")
