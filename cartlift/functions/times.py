"""Timestamp conversions and calendar fields, always in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_seconds,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLIS_PER_MINUTE = 60_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def from_epoch_millis(millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime.

    Collecting a timestamp column directly would convert it to the driver's local time zone.
    """
    return EPOCH + timedelta(milliseconds=millis)


def to_epoch_millis(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds, as stored in the raw tables."""
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def epoch_millis_to_minute(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, floored to the minute."""
    return timestamp_millis(millis - pmod(millis, lit(MILLIS_PER_MINUTE)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of complete 24-hour days from ``start`` to ``end``."""
    return floor((unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_DAY)
