"""Arithmetic on `timestamp_ntz` columns, independent of the session time zone.

`date_trunc` and `timestampdiff` first cast to a zoned timestamp, which shifts wall-clock times that fall in
a daylight-saving gap. This module uses interval arithmetic and time windows instead.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, window

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
MICROSECOND = timedelta(microseconds=1)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Using year 1 as the epoch keeps offsets non-negative, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_naive_utc(value: datetime) -> datetime:
    """Convert `value` to naive UTC, as used in the logs. Naive values are assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def start_of_day(value: datetime) -> datetime:
    """Truncate `value` to midnight."""
    return value.replace(hour=0, minute=0, second=0, microsecond=0)


def timestamp_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat(sep=' ')}'")


def to_units(column: str, unit: str) -> Column:
    """Convert a timestamp to the number of whole `unit`s (MICROSECOND to DAY) since `_ORIGIN`."""
    return expr(f"({column} - {_ORIGIN}) div INTERVAL 1 {unit}")


def from_units(count: str, unit: str) -> Column:
    """Convert a count of `unit`s since `_ORIGIN` to a timestamp. Inverse of `to_units`."""
    return expr(f"{_ORIGIN} + INTERVAL 1 {unit} * ({count})")


def truncate_timestamp(column: str, unit: str) -> Column:
    """Truncate a timestamp to `unit` precision."""
    return from_units(f"({column} - {_ORIGIN}) div INTERVAL 1 {unit}", unit)


def boundaries_crossed(start: str, end: str, unit: str) -> Column:
    """Compute a duration as the warehouse does, truncating both timestamps to `unit` before subtracting."""
    return to_units(end, unit) - to_units(start, unit)


def elapsed_micros(start: str, end: str) -> Column:
    """Return the exact duration in microseconds."""
    return expr(f"({end} - {start}) div INTERVAL 1 MICROSECOND")


def hour_start(column: str) -> Column:
    """Return the start of the timestamp's hour. Like any time window, this drops rows with a null timestamp."""
    return window(column, "1 hour")["start"]


def hourly_tick(column: str) -> Column:
    """Return the first hour boundary strictly after the timestamp. Drops rows with a null timestamp."""
    return window(column, "1 hour")["end"]


def daily_tick(column: str, daily_hour: int) -> Column:
    """Return the first `daily_hour`:00 strictly after the timestamp. Drops rows with a null timestamp."""
    return window(column, "1 day", startTime=f"{daily_hour} hours")["end"]
