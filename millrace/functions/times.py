"""Exact arithmetic on epoch times. Windows are epoch-aligned, including those before 1970."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000


def window_start(time: Column | str, size: int) -> Column:
    """Return the largest multiple of `size` less than or equal to `time`."""
    time = F.col(time) if isinstance(time, str) else time
    return time - F.pmod(time, F.lit(size))


def window_end(time: Column | str, size: int) -> Column:
    """Return the smallest multiple of `size` greater than `time`."""
    return window_start(time, size) + size


def window_index(time: Column | str, size: int) -> Column:
    """Floor-divide `time` by `size` using integer arithmetic; `/` would convert to floating point."""
    time = F.col(time) if isinstance(time, str) else time
    return F.call_function("div", time, F.lit(size)) - (time % size < 0).cast("int")


def hour_start(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return F.timestamp_seconds(window_start(seconds, HOUR))


def utc_day(seconds: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(window_index(seconds, DAY).cast("int"))


def next_midnight(seconds: Column | str) -> Column:
    """Return the timestamp of the next UTC midnight."""
    return F.timestamp_seconds(window_end(seconds, DAY))


def is_gap_within_limit(later: Column, earlier: Column, limit: int) -> Column:
    """Return whether `later - earlier <= limit`, even if the difference would overflow 64 bits."""
    return F.coalesce(F.try_subtract(later, earlier) <= limit, later < earlier)
