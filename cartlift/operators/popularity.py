"""Item popularity metrics and the cold-start recommendation list derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
)

from cartlift.operators.features import FeatureTable
from cartlift.operators.grouping import deal_by, estimate_num_partitions
from cartlift.operators.joins import semi_join
from cartlift.operators.ordering import top_k, top_k_per_group

POPULAR_LIST_LENGTH = 50

# 2^13 HyperLogLog registers give a standard error of 1.2%; small sets are counted almost exactly.
SKETCH_BITS = 13


def count_users_per_item(events: DataFrame) -> DataFrame:
    """Compute the exact number of distinct ``users`` per item.

    The events are counted first to bound the number of distinct pairs in each partition.
    """
    keys = ["item_id", "user_id"]
    pairs = deal_by(
        events.select(keys), estimate_num_partitions(events), *keys
    ).distinct()
    return pairs.groupBy("item_id").agg(count("user_id").alias("users"))


def approx_count_users_per_item(
    events: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Count ``events`` exactly and estimate distinct ``users`` per item, in one small shuffle."""
    sketches = events.groupBy("item_id").agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", sketch_bits).alias("sketch"),
    )
    # A sketch's own estimate depends on input order; the estimate of a union does not.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    user_count = greatest(lit(1), least(estimate, "events"))
    return sketches.select("item_id", "events", user_count.alias("users"))


def top_items_by_users(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by distinct users."""
    return top_popular(count_users_per_item(events), k)


def top_items_by_cart_users(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by add-to-cart users, flagging those in the overall top ``k``."""
    top_overall = top_items_by_users(events, k).select(
        "item_id", lit(True).alias("in_overall_top")
    )
    top_carted = top_items_by_users(events.filter("target = 1"), k)
    return top_carted.join(top_overall, "item_id", "left").fillna(
        {"in_overall_top": False}
    )


def top_items_by_rating(
    table: FeatureTable, k: int = 10, carts_only: bool = False
) -> DataFrame:
    """Return features for the first event (or add-to-cart) of each of the ``k`` top-rated items."""
    events = table.events.filter("target = 1") if carts_only else table.events
    items = semi_join(table.items, events, "item_id") if carts_only else table.items
    rating_order = [desc("rating"), "item_id"]
    top_item_ids = [
        row.item_id for row in items.orderBy(*rating_order).limit(k).collect()
    ]
    events = events.filter(col("item_id").isin(top_item_ids))
    event_order = ["timestamp", "user_id", "target", "istransaction"]
    features = table.describe(top_k_per_group(events, "item_id", event_order, 1))
    return top_k(features, rating_order, k).select("rank", *features.columns)


def item_popularity(train: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute distinct ``users`` and ``avg_rating`` for each rated item with a training event.

    All events for an item share the same rating, so that rating is also their mean.
    """
    avg_ratings = ratings.select("item_id", col("rating").alias("avg_rating"))
    return count_users_per_item(train).join(avg_ratings, "item_id")


def top_popular(popularity: DataFrame, k: int = POPULAR_LIST_LENGTH) -> DataFrame:
    """Return the top ``k`` items by ``users``, ranked from 1, breaking ties by the lowest id."""
    return top_k(popularity, [desc("users"), "item_id"], k)
