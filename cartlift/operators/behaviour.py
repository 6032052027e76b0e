"""User behaviour metrics: activity, event distribution and the view-cart-purchase funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullifzero,
    percentile,
    sqrt,
    try_divide,
    when,
)

from cartlift.functions.numbers import parse_digits, zero_if_null
from cartlift.functions.times import utc_date
from cartlift.operators.categories import category_roots
from cartlift.operators.cleaning import calendar_features
from cartlift.operators.properties import latest_properties
from cartlift.sources.schemas import CART, PURCHASE, VIEW

FUNNEL_STEPS = {"views": VIEW, "carts": CART, "purchases": PURCHASE}
NO_ROOT = -1


def activity_by(events: DataFrame, group_col: str) -> DataFrame:
    """Count events and distinct users by ``day_of_week``, ``day`` or ``hour``."""
    return (
        calendar_features(events)
        .groupBy(group_col)
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Return the count and share of each event type."""
    counts = events.groupBy("event").agg(count("*").alias("events"))
    return counts.withColumn(
        "share", col("events") / counts.agg(F.sum("events")).scalar()
    )


def target_balance(events: DataFrame, group_col: str) -> DataFrame:
    """Return the event count and share of each target class per ``group_col`` value."""
    counts = events.groupBy(group_col, "target").agg(count("*").alias("events"))
    total = F.sum("events").over(Window.partitionBy(group_col))
    return counts.withColumn("share", col("events") / total)


def avg_events_per_user(events: DataFrame) -> DataFrame:
    """Return mean events per user, and mean cart events among users with at least one."""
    user_counts = events.groupBy("user_id").agg(
        count("*").alias("events"), F.sum("target").alias("carts")
    )
    return user_counts.agg(
        avg("events").alias("avg_events"), avg(nullifzero("carts")).alias("avg_carts")
    )


def carts_per_user_histogram(events: DataFrame) -> DataFrame:
    """Count ``users`` by their number of ``carts``, excluding users with none.

    ``n`` cart events yield fewer than ``sqrt(2 * n)`` distinct counts, so the result stays small.
    """
    user_counts = (
        events.filter("target = 1").groupBy("user_id").agg(count("*").alias("carts"))
    )
    return user_counts.groupBy("carts").agg(count("*").alias("users"))


def carts_per_user_summary(events: DataFrame) -> DataFrame:
    """Compute summary statistics and exact quartiles of carts per user with at least one cart."""
    carts, users = col("carts"), col("users")
    # Use exact integer moments to avoid catastrophic cancellation in the variance.
    n = F.sum(users)
    total = F.sum(users * carts.cast("decimal(19)"))
    sum_squares = F.sum(users * carts * carts.cast("decimal(19)"))
    variance = try_divide(
        (n * sum_squares - total * total).cast("double"), n * (n - 1.0)
    )
    quartiles = percentile(carts, [0.25, 0.5, 0.75], users)
    return carts_per_user_histogram(events).agg(
        zero_if_null(n).alias("users"),
        (total.cast("double") / n).alias("mean_carts"),
        sqrt(variance).alias("std_carts"),
        F.min(carts).alias("min_carts"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max(carts).alias("max_carts"),
    )


def funnel_kpis(events: DataFrame) -> DataFrame:
    """Return the funnel KPIs as a single row.

    ``conversion`` is carts per view. ``purchase_frequency`` is the share of cart users with any
    purchase at or after their first cart event; it requires untruncated timestamps.
    """
    event = col("event")
    timestamp = col("timestamp")
    user_stats = events.groupBy("user_id").agg(
        *_funnel_step_counts(),
        F.min(when(event == CART, timestamp)).alias("first_cart"),
        F.max(when(event == PURCHASE, timestamp)).alias("last_purchase"),
    )
    totals = user_stats.agg(
        *_funnel_step_totals(),
        count("first_cart").alias("cart_users"),
        count_if(col("last_purchase") >= col("first_cart")).alias("buying_cart_users"),
    )
    frequency = try_divide("buying_cart_users", "cart_users").alias(
        "purchase_frequency"
    )
    return totals.select(
        *FUNNEL_STEPS, _conversion_rate(), "cart_users", "buying_cart_users", frequency
    )


def daily_funnel(events: DataFrame) -> DataFrame:
    """Aggregate views, carts, purchases and conversion by UTC date. Supports streaming input."""
    by_date = events.groupBy(utc_date(col("timestamp")).alias("event_date"))
    return by_date.agg(*_funnel_step_counts()).select("*", _conversion_rate())


def root_category_funnel(
    events: DataFrame, history: DataFrame, tree: DataFrame
) -> DataFrame:
    """Aggregate the funnel by root category, grouping items without one under ``NO_ROOT``."""
    categories = latest_properties(history, ["categoryid"]).withColumn(
        "categoryid", parse_digits(col("categoryid"))
    )
    item_roots = categories.join(category_roots(tree), "categoryid")
    return (
        events.groupBy("item_id")
        .agg(*_funnel_step_counts())
        .join(item_roots, "item_id", "left")
        .groupBy(coalesce("root_id", lit(NO_ROOT)).alias("root_id"))
        .agg(*_funnel_step_totals())
        .select("*", _conversion_rate())
    )


def _funnel_step_counts() -> list[Column]:
    return [
        count_if(col("event") == event).alias(step)
        for step, event in FUNNEL_STEPS.items()
    ]


def _funnel_step_totals() -> list[Column]:
    return [zero_if_null(F.sum(step)).alias(step) for step in FUNNEL_STEPS]


def _conversion_rate() -> Column:
    return try_divide("carts", "views").alias("conversion")
