"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(periods_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(periods_since_epoch(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(periods_since_epoch(timestamp, HOUR), lit(24))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)
