"""Operators on item property history with columns ``timestamp, item_id, property, value``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    when,
)

from cartlift.operators.copies import count_duplicates, repeat_rows
from cartlift.operators.ordering import top_k

# The twelve properties that most items have.
COMMON_PROPERTIES = (
    "available",
    "categoryid",
    "790",
    "888",
    "283",
    "6",
    "678",
    "364",
    "776",
    "764",
    "159",
    "112",
)


def get_known_items(
    history: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the distinct item IDs with any of the named properties (default: any property)."""
    filtered = (
        history if names is None else history.filter(col("property").isin(*names))
    )
    return filtered.select("item_id").distinct()


def dedup_property_history(history: DataFrame) -> DataFrame:
    """Keep the latest row per item, property and value. Superseded values are retained."""
    grouped = history.groupBy("item_id", "property", "value")
    return grouped.agg(F.max("timestamp").alias("timestamp")).select(history.columns)


def repeated_property_values(history: DataFrame) -> DataFrame:
    """Drop one earliest row per item, property and value, and return the ``n - 1`` repeats."""
    # Collapsing duplicates leaves at most one row per minute in a window partition, limiting skew.
    value_window = Window.partitionBy("item_id", "property", "value").orderBy(
        "timestamp"
    )
    is_earliest = (row_number().over(value_window) == 1).cast("int")
    return repeat_rows(count_duplicates(history), col("copies") - is_earliest).select(
        history.columns
    )


def latest_properties(
    history: DataFrame, names: Sequence[str] = COMMON_PROPERTIES
) -> DataFrame:
    """Pivot the latest values of the named properties into one row per item that has any.

    Nulls never overwrite a value, and ties within a minute resolve to the lexicographically
    greatest value. Numeric column names are prefixed with ``p_``.
    """

    def get_latest_value(name: str) -> Column:
        has_value = (col("property") == name) & col("value").isNotNull()
        value = F.max(when(has_value, _observation_sort_key()))["value"]
        return value.alias(f"p_{name}" if name.isdigit() else name)

    filtered = history.filter(col("property").isin(*names))
    return filtered.groupBy("item_id").agg(*(get_latest_value(name) for name in names))


def get_current_values(history: DataFrame) -> DataFrame:
    """Return the latest non-null value and its timestamp for each item and property."""
    return (
        history.filter(col("value").isNotNull())
        .groupBy("item_id", "property")
        .agg(F.max(_observation_sort_key()).alias("latest"))
        .select("item_id", "property", "latest.*")
    )


def filter_newer_values(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming rows that are new or supersede an existing row.

    Both inputs must be results of ``get_current_values``.
    """
    join_keys = ["item_id", "property"]
    joined = incoming.join(
        existing.select(*join_keys, _observation_sort_key().alias("stored")),
        join_keys,
        "left",
    )
    should_upsert = col("stored").isNull() | (_observation_sort_key() > col("stored"))
    return joined.filter(should_upsert).select(incoming.columns)


def item_property_values(history: DataFrame, item_id: Column | int) -> DataFrame:
    """Return the distinct property-value pairs in one item's history."""
    item_history = history.filter(col("item_id") == item_id)
    return item_history.select("item_id", "property", "value").distinct()


def top_properties(history: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` properties by number of distinct item-value pairs."""
    entry_counts = (
        dedup_property_history(history)
        .groupBy("property")
        .agg(count("*").alias("entries"))
    )
    return top_k(entry_counts, [desc("entries"), "property"], k)


def property_coverage(
    history: DataFrame, names: Sequence[str] = COMMON_PROPERTIES
) -> DataFrame:
    """Count the items with at least one of the named properties, and the items in total."""
    is_covered = bool_or(col("property").isin(*names)).alias("covered")
    items = history.groupBy("item_id").agg(is_covered)
    return items.agg(
        count_if("covered").alias("covered_items"), count("*").alias("all_items")
    )


def _observation_sort_key() -> Column:
    """Return a struct that orders observations by timestamp, then by value."""
    return struct("timestamp", "value")
