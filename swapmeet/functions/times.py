"""Timestamp arithmetic in UTC, independent of the session time zone. Durations are in microseconds."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_from_unix_date,
    datediff,
    lit,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for 64-bit values."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "int"
    )


def parse_time(iso_text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def timestamp_literal(iso_text: str) -> Column:
    return lit(parse_time(iso_text))


def slot(timestamp: Column | str, window_duration: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(unix_micros(timestamp), window_duration)


def slot_start(timestamp: Column | str, window_duration: int) -> Column:
    return timestamp_micros(slot(timestamp, window_duration) * window_duration)


def add_duration(timestamp: Column | str, duration: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + duration)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def month_before(timestamp: Column | str) -> Column:
    """Subtract one calendar month, preserving the time of day and clamping to that month's last day."""
    day = utc_date(timestamp)
    return add_duration(
        timestamp, datediff(add_months(day, -1), day).cast("bigint") * DAY
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in whole milliseconds, rounded toward negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), MILLISECOND)
