"""Normalize raw shop data to the column names, flags and minute timestamps used by all jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, weekday

from cartlift.functions.numbers import zero_if_null
from cartlift.functions.times import epoch_millis_to_minute, utc_date, utc_hour
from cartlift.sources.schemas import CART


def normalize_columns(rows: DataFrame) -> DataFrame:
    """Rename ``visitorid`` to ``user_id`` and ``itemid`` to ``item_id``, if present."""
    return rows.withColumnsRenamed({"visitorid": "user_id", "itemid": "item_id"})


def fill_defaults(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls in the given numeric columns with 0."""
    return rows.withColumns({column: zero_if_null(column) for column in columns})


def minute_timestamp(rows: DataFrame) -> DataFrame:
    """Convert ``timestamp`` from epoch milliseconds to a timestamp floored to the minute."""
    return rows.withColumn("timestamp", epoch_millis_to_minute(col("timestamp")))


def purchase_flag(events: DataFrame) -> DataFrame:
    """Add the ``istransaction`` flag. A ``transactionid`` of 0 or null means no purchase."""
    return events.withColumn(
        "istransaction", (zero_if_null("transactionid") != 0).cast("int")
    )


def cart_target(events: DataFrame, event_type: str = CART) -> DataFrame:
    """Add the ``target`` label: 1 for ``event_type``, 0 for any other event, even a purchase."""
    # A cast, unlike a CASE expression, lets filters on the target be pushed down to the scan.
    return events.withColumn("target", col("event").eqNullSafe(event_type).cast("int"))


def calendar_features(events: DataFrame) -> DataFrame:
    """Add the UTC ``day_of_week`` (Monday is 0), ``day`` of the month and ``hour``."""
    timestamp = col("timestamp")
    date = utc_date(timestamp)
    return events.withColumns(
        {
            "day_of_week": weekday(date),
            "day": dayofmonth(date),
            "hour": utc_hour(timestamp),
        }
    )


def clean_events(raw: DataFrame, drop_duplicates: bool = False) -> DataFrame:
    """Normalize raw or staged events and add ``istransaction`` and ``target``.

    Timestamps are floored to the minute and null transaction ids become 0. Exact duplicates are
    kept unless ``drop_duplicates`` is set. Supports streaming input.
    """
    events = normalize_columns(raw.distinct() if drop_duplicates else raw)
    events = fill_defaults(minute_timestamp(events), "transactionid")
    return cart_target(purchase_flag(events))


def clean_properties(raw: DataFrame) -> DataFrame:
    """Normalize raw or staged property records to use ``item_id`` and minute timestamps."""
    return minute_timestamp(normalize_columns(raw))
