"""Epoch-millisecond helpers.

Stored post keys are arrival times in epoch milliseconds written as decimal
text. Everything here is integer arithmetic on UTC epoch values, so results
do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
SEVEN_DAYS_MS = 7 * MS_PER_DAY

# An id is a time when, trimmed of surrounding white space, it is an optional
# sign and ASCII decimal digits; try_cast then rejects values beyond 64 bits.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_id_millis(c: Column | str) -> Column:
    """Parse a stored id to epoch milliseconds; null when it is not an integer.

    ``'1.7e12'``, ``'NaN'``, ``'abc'`` and ``''`` give null, as do values that
    do not fit a signed 64-bit integer.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), F.trim(c, F.lit(" \t\n\r\f\u000b")).try_cast("long"))


def age_millis(ms: Column | str, as_of_ms: int | Column) -> Column:
    """Reference time minus the post time; null on overflow instead of an error."""
    ref = as_of_ms if isinstance(as_of_ms, Column) else F.lit(int(as_of_ms)).cast("long")
    return F.try_subtract(ref, _col(ms))


def is_recent(ms: Column | str, as_of_ms: int, window_ms: int = SEVEN_DAYS_MS) -> Column:
    """Strictly younger than the window; future times pass, no lower bound."""
    return age_millis(ms, as_of_ms) < F.lit(int(window_ms)).cast("long")


def stamp_id(ms: Column | str) -> Column:
    """An arrival time in epoch milliseconds written as a decimal key."""
    return _col(ms).cast("string")


def epoch_millis(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits truncated."""
    return F.unix_millis(_col(ts))


def millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def truncate_millis(ms: Column | str, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a whole multiple of ``unit_ms``."""
    unit = F.lit(int(unit_ms)).cast("long")
    c = _col(ms)
    return c - F.pmod(c, unit)


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value, null outside the years 1 to 9999."""
    day = F.floor(_col(ms) / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(F.when(day.between(-719_162, 2_932_896), day).cast("int"))
