"""Build the feature table for model training by joining cleaned events to item attributes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, try_divide, unix_millis

from cartlift.functions.numbers import parse_digits, zero_if_null
from cartlift.functions.times import from_epoch_millis
from cartlift.operators.cleaning import calendar_features, fill_defaults
from cartlift.operators.joins import join_skewed, semi_join
from cartlift.operators.properties import get_known_items, latest_properties
from cartlift.sources import schemas
from cartlift.sources.storage import materialize


def filter_known_item_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only events whose ``item_id`` appears in ``items``."""
    return semi_join(events, items, "item_id", by_hash=True)


def build_item_catalogue(
    history: DataFrame,
    category_tree: DataFrame,
    qualifying_properties: Sequence[str] | None = None,
) -> DataFrame:
    """Return each known item with its latest ``available`` string, ``categoryid`` and ``parentid``.

    An item is known if it has one of ``qualifying_properties`` (any property by default). A missing
    or unparseable category defaults to 0 and gets the parent of category 0.
    """
    latest = latest_properties(history, ["available", "categoryid"])
    return (
        get_known_items(history, qualifying_properties)
        .join(latest, "item_id", "left")
        .withColumn("categoryid", zero_if_null(parse_digits(col("categoryid"))))
        .join(category_tree, "categoryid", "left")
        .select("item_id", "available", "categoryid", "parentid")
    )


def enrich_events(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner-join events to their item's latest state in the catalogue. Supports streaming.

    The catalogue is materialized first so that Spark picks the join strategy from its actual size.
    """
    enriched = join_skewed(events, materialize(catalogue), "item_id")
    return enriched.select(schemas.ENRICHED_EVENTS.fieldNames())


def item_event_counts(events: DataFrame) -> DataFrame:
    """Count events (not distinct users) per item as ``rating_count``."""
    return events.groupBy("item_id").agg(count("*").alias("rating_count"))


def minmax_rating(min_count: Column | int, max_count: Column | int) -> Column:
    """Min-max scale ``rating_count`` using the given bounds; return 0 if they are equal."""
    return zero_if_null(
        try_divide(col("rating_count") - min_count, lit(max_count) - min_count)
    )


def item_ratings(events: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Compute event counts and ``rating`` over all items, or only the given distinct ``items``.

    Pass only training events to avoid leaking later events into the rating.
    """
    counts = item_event_counts(events)
    if items is not None:
        counts = counts.join(items, "item_id", "left_semi")
    bounds = counts.agg(array(F.min("rating_count"), F.max("rating_count"))).scalar()
    rating = minmax_rating(col("extremes")[0], col("extremes")[1])
    return (
        counts.withColumn("extremes", bounds)
        .withColumn("rating", rating)
        .drop("extremes")
    )


def build_event_features(enriched: DataFrame) -> DataFrame:
    """Build the feature table from the materialized output of ``enrich_events``."""
    ratings = materialize(item_ratings(enriched))
    return _select_feature_columns(
        join_skewed(_cast_item_state(enriched), ratings, "item_id")
    )


@dataclass(frozen=True)
class FeatureTable:
    """Event features, defined as a join of cleaned events to a materialized table of rated items.

    The join is deferred to read time, so a job that needs a few days or users joins only those.
    Ratings and properties cover the whole period, including data from after each event.
    """

    events: DataFrame
    items: DataFrame
    end: datetime

    @classmethod
    def build(cls, events: DataFrame, catalogue: DataFrame) -> Self:
        """Compute ratings for catalogued items and set ``end`` to their latest event time."""
        activity = events.groupBy("item_id").agg(
            count("*").alias("rating_count"), F.max("timestamp").alias("last_event")
        )
        items = materialize(activity.join(_cast_item_state(catalogue), "item_id"))
        min_count, max_count, end_millis = items.agg(
            F.min("rating_count"),
            F.max("rating_count"),
            unix_millis(F.max("last_event")),
        ).first()
        items = items.withColumn(
            "rating", minmax_rating(min_count or 0, max_count or 0)
        )
        return cls(events, items, from_epoch_millis(end_millis or 0))

    @cached_property
    def rows(self) -> DataFrame:
        """Feature rows for all events on catalogued items."""
        return self.describe(self.events)

    def describe(self, events: DataFrame) -> DataFrame:
        """Return feature rows for a subset of the events."""
        return _select_feature_columns(join_skewed(events, self.items, "item_id"))


def _cast_item_state(df: DataFrame) -> DataFrame:
    parsed = df.withColumn("available", parse_digits(col("available"), "int"))
    return fill_defaults(parsed, "available", "parentid")


def _select_feature_columns(rated_events: DataFrame) -> DataFrame:
    return calendar_features(rated_events).select(schemas.EVENT_FEATURES.fieldNames())
