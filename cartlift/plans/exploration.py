"""Reports on the full event log, including duplicates and events for items without properties."""

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import behaviour, popularity
from cartlift.operators.cleaning import (
    clean_events,
    clean_properties,
    normalize_columns,
)
from cartlift.sources.shop import ShopDataset


def activity_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by day of the week (Monday is 0)."""
    return behaviour.activity_by(_load_clean_events(spark, data_dir), "day_of_week")


def activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by day of the month."""
    return behaviour.activity_by(_load_clean_events(spark, data_dir), "day")


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by hour of the day."""
    return behaviour.activity_by(_load_clean_events(spark, data_dir), "hour")


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of events across views, carts and purchases."""
    return behaviour.event_type_distribution(_load_clean_events(spark, data_dir))


def avg_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean events per user, and mean cart events among users with at least one."""
    return behaviour.avg_events_per_user(_load_clean_events(spark, data_dir))


def carts_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by exact number of cart events, showing the full long tail."""
    return behaviour.carts_per_user_histogram(_load_clean_events(spark, data_dir))


def carts_per_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and quartiles of cart counts among users with a cart event."""
    return behaviour.carts_per_user_summary(_load_clean_events(spark, data_dir))


def funnel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart count, view-to-cart conversion and user cart-to-purchase conversion."""
    return behaviour.funnel_kpis(
        normalize_columns(ShopDataset(spark, data_dir).events())
    )


def root_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up views, carts and purchases to the root categories."""
    shop = ShopDataset(spark, data_dir)
    return behaviour.root_category_funnel(
        normalize_columns(shop.events()),
        clean_properties(shop.properties()),
        shop.category_tree(),
    )


def item_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and approximate distinct users per item, to explore very large logs quickly."""
    return popularity.approx_count_users_per_item(_load_clean_events(spark, data_dir))


def top_items_by_users(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by distinct user count."""
    return popularity.top_items_by_users(_load_clean_events(spark, data_dir), k)


def top_items_by_cart_users(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` items by distinct cart users, compared with the most visited items."""
    return popularity.top_items_by_cart_users(_load_clean_events(spark, data_dir), k)


def _load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(ShopDataset(spark, data_dir).events())
