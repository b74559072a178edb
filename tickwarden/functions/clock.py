"""Time arithmetic on integer epoch microseconds, so that threshold comparisons are exact."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def bucket_start(timestamp: Column | str, bucket_seconds: Column | int) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket of ``bucket_seconds``."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional milliseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (unix_micros(end) - unix_micros(start)) / 1000


def timestamp_literal(value: datetime) -> Column:
    """Return a timestamp literal. ``value`` must be timezone-aware."""
    return timestamp_micros(lit((value - _EPOCH) // timedelta(microseconds=1)))
