"""Jobs that measure data leakage in the retraining features and build point-in-time features."""

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import features, point_in_time, splits
from cartlift.operators.cleaning import clean_events, clean_properties
from cartlift.session import run_concurrently
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table using properties and event counts from strictly earlier minutes."""
    events, history, category_tree = _load_sources(spark, data_dir)
    item_states = point_in_time.compute_item_states(events, history, category_tree)
    features_df = point_in_time.point_in_time_features(events, item_states)
    return TableStore.for_output(spark, output_dir).write_parquet(
        "point_in_time_features", features_df
    )


def feature_leakage_report(
    spark: SparkSession, data_dir: str, *, test_days: int = splits.TEST_DAYS
) -> DataFrame:
    """Compare the retraining features with their point-in-time values, by split and target."""
    events, history, category_tree = _load_sources(spark, data_dir)
    feature_table, item_states = run_concurrently(
        spark,
        lambda: features.FeatureTable.build(
            events, features.build_item_catalogue(history, category_tree)
        ),
        lambda: point_in_time.compute_item_states(events, history, category_tree),
    )
    labelled_events = splits.split_tail_days(
        events, feature_table.end, test_days
    ).labelled()
    return point_in_time.leakage_report(
        labelled_events, feature_table.items, item_states
    )


def _load_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    shop = ShopDataset(spark, data_dir)
    return (
        clean_events(shop.events()),
        clean_properties(shop.properties()),
        shop.category_tree(),
    )
