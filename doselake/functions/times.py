"""Date and time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_millis,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_slot_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index since the Unix epoch of the ``seconds``-wide bucket holding ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def time_slot_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its ``seconds``-wide bucket."""
    return timestamp_seconds(time_slot_index(timestamp, seconds) * seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_slot_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Shift ``timestamp`` by a fixed duration, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + round(seconds * 1_000_000))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole milliseconds from ``start`` to ``end``."""
    return unix_millis(end) - unix_millis(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, with millisecond precision."""
    return millis_between(start, end) / 1000
