"""Profiling and data quality checks for source tables."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
)

from cartlift.functions.numbers import zero_if_null, sum_where
from cartlift.operators.copies import count_duplicates, repeat_rows
from cartlift.operators.features import item_event_counts


def table_profile(df: DataFrame) -> DataFrame:
    """Profile each column's type and non-null count, plus the ``timestamp`` range, in one scan."""

    def profile_column(name: str, data_type: str) -> Column:
        timestamp = col(name) if name == "timestamp" else lit(None)
        return struct(
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(name).alias("non_null"),
            F.min(timestamp.cast("bigint")).alias("min_timestamp"),
            F.max(timestamp.cast("bigint")).alias("max_timestamp"),
        )

    column_profiles = array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(column_profiles.alias("columns")).select(inline("columns"))


def profile_table(df: DataFrame) -> DataFrame:
    """Summarize row count, rows with nulls, duplicates and timestamp range (if any) in one row."""
    occurrences = col("copies")
    timestamp = (
        col("timestamp") if "timestamp" in df.columns else lit(None).cast("bigint")
    )
    return count_duplicates(df).agg(
        zero_if_null(F.sum(occurrences)).alias("row_count"),
        sum_where(_has_null(df), occurrences).alias("null_rows"),
        zero_if_null(F.sum(occurrences - 1)).alias("duplicate_rows"),
        F.min(timestamp).alias("first_timestamp"),
        F.max(timestamp).alias("last_timestamp"),
    )


def null_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null in any column."""
    return df.filter(_has_null(df))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the ``n - 1`` duplicates from each group of ``n`` identical rows."""
    return repeat_rows(count_duplicates(df), col("copies") - 1).select(df.columns)


def event_types_by_nullness(raw_events: DataFrame) -> DataFrame:
    """List the event types that occur with and without a transaction ID."""
    has_transaction_id = isnotnull("transactionid").alias("has_transactionid")
    return raw_events.select(has_transaction_id, "event").distinct()


def orphan_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row with the count and share of events that have no match in ``items``.

    ``items`` must be unique on ``item_id``.
    """
    known_items = items.select("item_id", lit(True).alias("known"))
    counts = item_event_counts(events).join(known_items, "item_id", "left")
    totals = counts.agg(
        zero_if_null(F.sum("rating_count")).alias("total_events"),
        sum_where(isnull("known"), col("rating_count")).alias("orphan_events"),
    )
    return totals.withColumn(
        "orphan_share", try_divide("orphan_events", "total_events")
    )


def filter_events(
    raw_events: DataFrame,
    user_id: Column | int | None,
    item_id: Column | int | None,
    event_types: Sequence[str],
) -> DataFrame:
    """Return the events of the given types that match the user or the item."""
    matches_user_or_item = (col("visitorid") == user_id) | (col("itemid") == item_id)
    return raw_events.filter(col("event").isin(*event_types) & matches_user_or_item)


def _has_null(df: DataFrame) -> Column:
    return reduce(operator.or_, map(isnull, df.columns))
