"""Data quality jobs for the source tables: nulls, duplicates, orphan records and spot checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import categories, properties, quality
from cartlift.operators.cleaning import clean_properties, normalize_columns
from cartlift.operators.joins import union_labelled
from cartlift.operators.ordering import most_frequent
from cartlift.operators.sampling import sample_rows
from cartlift.sources.schemas import CART, PURCHASE
from cartlift.sources.shop import SOURCE_SCHEMAS, ShopDataset
from cartlift.sources.storage import TableStore


def load_and_check_sources(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Report row count, nulls, duplicates and time range for the four ``<name>.csv`` sources."""
    csv_store = TableStore(spark, csv_dir)
    reports = {
        name: quality.profile_table(csv_store.read_csv(f"{name}.csv", schema))
        for name, schema in SOURCE_SCHEMAS.items()
    }
    return union_labelled("table_name", reports)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column types, non-null counts and timestamp ranges of the four sources."""
    sources = ShopDataset(spark, data_dir).sources()
    profiles = {name: quality.table_profile(df) for name, df in sources.items()}
    return union_labelled("table_name", profiles)


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the four sources that have a null in any column."""
    sources = ShopDataset(spark, data_dir).sources()
    null_rows_by_table = {name: quality.null_rows(df) for name, df in sources.items()}
    return union_labelled("table_name", null_rows_by_table)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate events, excluding one occurrence of each."""
    return quality.duplicate_rows(ShopDataset(spark, data_dir).events())


def repeated_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that repeat an earlier value for the same item and property."""
    return properties.repeated_property_values(
        clean_properties(ShopDataset(spark, data_dir).properties())
    )


def event_types_by_nullness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types that occur with and without a transaction ID."""
    return quality.event_types_by_nullness(ShopDataset(spark, data_dir).events())


def category_child_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct subcategories of each parent category."""
    return categories.category_child_counts(
        ShopDataset(spark, data_dir).category_tree()
    )


def category_parent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parents of each category. The expected count is 1, or 0 for a root."""
    return categories.category_parent_counts(
        ShopDataset(spark, data_dir).category_tree()
    )


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that have at least one of the common properties."""
    return properties.property_coverage(
        clean_properties(ShopDataset(spark, data_dir).properties())
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events dropped by requiring items to have any property, or a common property."""
    shop = ShopDataset(spark, data_dir)
    events = normalize_columns(shop.events())
    history = clean_properties(shop.properties())
    rules = {"any_property": None, "common_property": properties.COMMON_PROPERTIES}
    orphan_counts = {
        rule: quality.orphan_events(
            events, properties.get_known_items(history, property_names)
        )
        for rule, property_names in rules.items()
    }
    return union_labelled("known_by", orphan_counts)


def sample_events(
    spark: SparkSession, data_dir: str, *, n: int = 5, seed: int = 42
) -> DataFrame:
    """Sample ``n`` random events for inspection. Deterministic for a given log and seed."""
    return sample_rows(ShopDataset(spark, data_dir).events(), n, seed)


def lookup_events(
    spark: SparkSession,
    data_dir: str,
    *,
    user: int | None = None,
    item: int | None = None,
    event_types: Sequence[str] = (CART, PURCHASE),
) -> DataFrame:
    """Return events matching a user or item. If neither is given, use the most frequent of each."""
    events = ShopDataset(spark, data_dir).events()
    if user is None and item is None:
        user = most_frequent(events, "visitorid")
        item = most_frequent(events, "itemid")
    return quality.filter_events(events, user, item, event_types)
