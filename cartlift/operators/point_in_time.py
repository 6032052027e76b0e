"""Point-in-time item features that use only data from before each minute, to avoid leakage.

Events and property observations are first aggregated to one row per item and minute. An item's
window is therefore bounded by the number of minutes in the log, regardless of its event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    last,
    lead,
    lit,
    struct,
    unix_seconds,
    when,
)

from cartlift.functions.numbers import parse_digits, zero_if_null
from cartlift.operators.as_of import interval_min_max
from cartlift.operators.cleaning import calendar_features
from cartlift.operators.features import minmax_rating
from cartlift.operators.joins import join_skewed, union_all
from cartlift.operators.properties import get_known_items
from cartlift.sources import schemas
from cartlift.sources.storage import materialize

ITEM_TIME_KEYS = ["item_id", "time"]
STATE_COLUMNS = ("available", "categoryid", "parentid")


def compute_item_states(
    events: DataFrame, history: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Compute ``STATE_COLUMNS``, ``rating_count`` and ``rating`` for each known item and minute
    (``time``) in which it has an event. Values use only earlier minutes and default to 0.
    """
    timeline = materialize(_build_timeline(events, history))
    min_time, max_time = timeline.agg(
        zero_if_null(F.min("time")), zero_if_null(F.max("time"))
    ).first()
    intervals = timeline.select(
        (col("time") + 1).alias("start"),
        (coalesce("next_time", lit(max_time)) + 1).alias("end"),
        (col("rating_count") + col("events")).alias("value"),
    )
    bounds = materialize(
        interval_min_max(
            timeline.select("time").distinct(), intervals, max_time - min_time
        )
    )
    rating = when(col("rating_count") > 0, minmax_rating(col("low"), col("high")))
    enriched = timeline.join(category_tree, "categoryid", "left").join(
        bounds, "time", "left"
    )
    state_cols = (zero_if_null(name).alias(name) for name in STATE_COLUMNS)
    return enriched.select(
        *ITEM_TIME_KEYS,
        *state_cols,
        "rating_count",
        zero_if_null(rating).alias("rating"),
    )


def point_in_time_features(events: DataFrame, states: DataFrame) -> DataFrame:
    """Build features by joining cleaned events to ``compute_item_states`` on item and minute."""
    features = calendar_features(
        join_skewed(events.withColumn("time", _epoch_minute()), states, ITEM_TIME_KEYS)
    )
    return features.select(*schemas.EVENT_FEATURES.fieldNames(), "rating_count")


def leakage_report(
    labelled: DataFrame, items: DataFrame, states: DataFrame
) -> DataFrame:
    """Report how often final and point-in-time item features differ, per split and target."""
    counts = labelled.groupBy(
        "split", "target", "item_id", _epoch_minute().alias("time")
    ).count()
    final_states = items.select(
        "item_id", struct(*STATE_COLUMNS, "rating").alias("final")
    )
    joined = join_skewed(
        join_skewed(counts, states, ITEM_TIME_KEYS), final_states, "item_id"
    )

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * col("count"))

    def count_mismatches(name: str) -> Column:
        return weighted_sum((col(name) != col("final")[name]).cast("int")).alias(
            f"{name}_differs"
        )

    rating_mae = weighted_sum(F.abs(col("rating") - col("final.rating"))) / F.sum(
        "count"
    )
    return joined.groupBy("split", "target").agg(
        F.sum("count").alias("events"),
        *map(count_mismatches, STATE_COLUMNS),
        rating_mae.alias("rating_gap"),
    )


def _epoch_minute() -> Column:
    return floor(unix_seconds("timestamp") / 60)


def _build_timeline(events: DataFrame, history: DataFrame) -> DataFrame:
    properties = ["available", "categoryid"]
    group_keys = ["item_id", _epoch_minute().alias("time")]
    event_counts = events.groupBy(*group_keys).agg(count("*").alias("events"))
    pivot_cols = (
        F.max(when(col("property") == x, col("value"))).alias(x) for x in properties
    )
    observations = (
        history.filter(col("property").isin(properties))
        .groupBy(*group_keys)
        .agg(*pivot_cols)
    )
    entries = union_all(
        [join_skewed(event_counts, get_known_items(history), "item_id"), observations]
    )

    # Events sort first within a minute, so observations from that minute do not leak into them.
    item_window = Window.partitionBy("item_id").orderBy("time", isnull("events"))
    preceding_window = item_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_latest_value(name: str, data_type: str) -> Column:
        raw_value = last(name, ignorenulls=True).over(preceding_window)
        return zero_if_null(parse_digits(raw_value, data_type)).alias(name)

    states = entries.select(
        *ITEM_TIME_KEYS,
        "events",
        zero_if_null(F.sum("events").over(preceding_window)).alias("rating_count"),
        get_latest_value("available", "int"),
        get_latest_value("categoryid", "bigint"),
    )
    return states.filter(isnotnull("events")).withColumn(
        "next_time", lead("time").over(item_window)
    )
