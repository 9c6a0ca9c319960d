"""Column expressions. Every function takes a column name or Column and returns a Column."""

from tarmac.functions.numeric import truncated_int
from tarmac.functions.temporal import (
    DAY_MICROS,
    clock_on_date,
    epoch_date,
    minutes_between,
    seconds_between,
    time_of_day_seconds,
)
from tarmac.functions.text import collapse_whitespace, normalize_code, null_tokens, strip_code

__all__ = [
    "DAY_MICROS",
    "clock_on_date",
    "collapse_whitespace",
    "epoch_date",
    "minutes_between",
    "normalize_code",
    "null_tokens",
    "seconds_between",
    "strip_code",
    "time_of_day_seconds",
    "truncated_int",
]
