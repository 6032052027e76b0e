"""Scheduled ranker retraining, as an end-to-end pipeline and as individual stages.

Events are filtered to items with at least one property and split relative to the latest remaining
event: the last 3 days are the holdout, and the rest of the last ``test_days`` provide the labels.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from cartlift.functions.times import utc_date
from cartlift.operators import features, splits
from cartlift.operators.cleaning import clean_events, clean_properties
from cartlift.operators.encoding import id_dictionaries, write_dictionaries
from cartlift.operators.properties import dedup_property_history, get_known_items
from cartlift.operators.splits import TEST_DAYS
from cartlift.plans import ranker_steps as steps
from cartlift.plans.ingestion import read_staged, stage_sources
from cartlift.plans.progress import Report, resumable_run
from cartlift.session import changed_settings, run_concurrently, repartition_if_needed
from cartlift.sources import schemas
from cartlift.sources.database import TABLES, ShopDatabase
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore

RETRAINING_TREES = 3500

# Writing the splits overrides a session config; the lock stops a concurrent write from resetting it.
_SPLIT_WRITE_LOCK = Lock()


@dataclass(frozen=True)
class SamplingConfig:
    """Test period length and number of negatives to sample per user with a cart event."""

    test_days: int = TEST_DAYS
    negatives_per_user: int = 1


def retrain_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = RETRAINING_TREES,
    test_days: int = TEST_DAYS,
    negatives_per_user: int = 1,
) -> DataFrame:
    """Train and save a ranker from the raw sources, and return personalized recommendations."""
    store = TableStore.for_output(spark, output_dir)
    sampling = SamplingConfig(test_days, negatives_per_user)
    return retrain(
        ShopDataset(spark, data_dir), store, data_dir, trees, sampling=sampling
    )


def retrain_from_database(
    spark: SparkSession,
    url: str,
    output_dir: str | None = None,
    *,
    run: str = "scheduled",
    trees: int = RETRAINING_TREES,
    test_days: int = TEST_DAYS,
    negatives_per_user: int = 1,
    tables: Sequence[str] = TABLES,
) -> DataFrame:
    """Retrain the ranker on source tables extracted over JDBC."""
    store = TableStore.for_output(spark, output_dir)
    sampling = SamplingConfig(test_days, negatives_per_user)
    return retrain(
        ShopDatabase(spark, url, tables=tables), store, run, trees, sampling=sampling
    )


def retrain_from_stream(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = RETRAINING_TREES,
    test_days: int = TEST_DAYS,
    negatives_per_user: int = 1,
) -> DataFrame:
    """Retrain on the committed micro-batches of ``transformed_events`` in ``stream_dir``.

    The table is only read, so the stream can keep running and ``output_dir`` can be ``stream_dir``.
    ``data_dir`` only supplies the item IDs to encode. The training set must contain both classes.
    """
    history = clean_properties(ShopDataset(spark, data_dir).properties())
    store = TableStore.for_output(spark, output_dir)
    _run_features_stage(TableStore(spark, stream_dir), store)
    training_df, _ = _run_split_stage(
        store, history, SamplingConfig(test_days, negatives_per_user)
    )
    if training_df.select("target").distinct().count() < 2:
        raise ValueError(
            "The label period needs carts, and other events of their users"
        )
    return steps.fit_and_rank(store, trees)


def transform_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the events, drop those for unknown items, and join each item's latest properties."""
    shop = ShopDataset(spark, data_dir)
    store = TableStore.for_output(spark, output_dir)
    return _write_transformed_events(
        store,
        repartition_if_needed(shop.events()),
        shop.properties(),
        shop.category_tree(),
    )


def event_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table: flags, item properties, calendar fields and a popularity rating."""
    table = _build_feature_table(ShopDataset(spark, data_dir))
    features_df = table.describe(repartition_if_needed(table.events))
    return _write_features(TableStore.for_output(spark, output_dir), features_df)


def split_tail_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Write the train, label and holdout events, and return the size of each split."""
    shop = ShopDataset(spark, data_dir)
    events = clean_events(shop.events())
    items = get_known_items(clean_properties(shop.properties()))
    filtered_events = features.filter_known_item_events(
        repartition_if_needed(events), items
    )
    split_events = splits.split_tail_days(
        filtered_events, splits.get_latest_event_time(events, items), test_days
    ).labelled()
    store = TableStore.for_output(spark, output_dir)
    # Concurrent writers keep all three partition files open per task, avoiding a sort by split.
    with _SPLIT_WRITE_LOCK, changed_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"}
    ):
        written_df = store.write_parquet(
            "split_events", split_events, partition_by="split"
        )
    return splits.split_summary(written_df)


def retrain_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = TEST_DAYS,
    negatives_per_user: int = 1,
) -> DataFrame:
    """Write the training set: label-period cart events plus sampled negatives for their users."""
    shop = ShopDataset(spark, data_dir)
    store = TableStore.for_output(spark, output_dir)
    builder = partial(
        steps.retraining_training_rows, negatives_per_user=negatives_per_user
    )
    return _write_candidates_from_sources(shop, store, test_days, training_set=builder)


def retrain_ranking_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Write the ranking set: all historical events of users active in the holdout period."""
    shop = ShopDataset(spark, data_dir)
    store = TableStore.for_output(spark, output_dir)
    return _write_candidates_from_sources(
        shop, store, test_days, ranking_set=steps.retraining_ranking_rows
    )


def retrain(
    source: ShopDataset | ShopDatabase,
    store: TableStore,
    run: str,
    trees: int = RETRAINING_TREES,
    notify: Callable[[Report], None] | None = None,
    sampling: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Run all five stages on a file or database source, and return the recommendations.

    Restarting an interrupted run with the same ``run`` and settings skips completed stages.
    The ``notify`` callback receives a success or failure report.
    """
    settings = {"job": "retraining", "run": run, "trees": trees, **asdict(sampling)}
    with resumable_run(store, settings, notify) as run_stage:
        run_stage("staging", lambda: stage_sources(source, store))
        run_stage(
            "transform", lambda: _write_transformed_events(store, **read_staged(store))
        )
        history = store.read_parquet("property_history", schemas.PROPERTY_HISTORY)
        run_stage("features", lambda: _run_features_stage(store, store))
        run_stage("split", lambda: _run_split_stage(store, history, sampling))
        run_stage("fit", lambda: steps.fit_and_rank(store, trees))
    return store.read_parquet("recommendations", schemas.RECOMMENDATIONS)


def _write_transformed_events(
    store: TableStore, events: DataFrame, items: DataFrame, category_tree: DataFrame
) -> DataFrame:
    history = clean_properties(items)
    catalogue = features.build_item_catalogue(history, category_tree)
    enriched = features.enrich_events(clean_events(events), catalogue)
    written_df, _ = run_concurrently(
        store.spark,
        partial(store.write_parquet, "transformed_events", enriched),
        partial(
            store.write_parquet, "property_history", dedup_property_history(history)
        ),
    )
    return written_df


def _run_features_stage(input_store: TableStore, output_store: TableStore) -> None:
    enriched = input_store.read_parquet("transformed_events", schemas.ENRICHED_EVENTS)
    _write_features(output_store, features.build_event_features(enriched))


def _write_features(store: TableStore, features_df: DataFrame) -> DataFrame:
    """Write features partitioned by month, so queries on recent weeks can skip older files."""
    with_month_df = features_df.withColumn(
        "month", trunc(utc_date(col("timestamp")), "month")
    )
    return store.write_parquet(
        "event_features", with_month_df, partition_by="month"
    ).drop("month")


def _run_split_stage(
    store: TableStore, history: DataFrame, sampling: SamplingConfig
) -> list[DataFrame]:
    features_df = store.read_parquet("event_features", schemas.EVENT_FEATURES)
    num_negatives = sampling.negatives_per_user
    return steps.write_candidates(
        store,
        splits.split_tail_days(
            features_df, splits.get_latest_event_time(features_df), sampling.test_days
        ),
        lambda: write_dictionaries(store, id_dictionaries(features_df, history)),
        training_set=partial(
            steps.retraining_training_rows, negatives_per_user=num_negatives
        ),
        ranking_set=steps.retraining_ranking_rows,
    )


def _build_feature_table(shop: ShopDataset) -> features.FeatureTable:
    catalogue = features.build_item_catalogue(
        clean_properties(shop.properties()), shop.category_tree()
    )
    return features.FeatureTable.build(clean_events(shop.events()), catalogue)


def _write_candidates_from_sources(
    shop: ShopDataset,
    store: TableStore,
    test_days: int,
    **builder: steps.CandidateBuilder,
) -> DataFrame:
    table = _build_feature_table(shop)
    history = clean_properties(shop.properties())

    def write_id_dictionaries() -> DataFrame:
        return write_dictionaries(
            store, id_dictionaries(table.rows, history, table.items)
        )

    raw_split = splits.split_tail_days(shop.events(), table.end, test_days)
    feature_split = raw_split.then(clean_events).then(table.describe)
    [candidates_df] = steps.write_candidates(
        store, feature_split, write_id_dictionaries, **builder
    )
    return candidates_df
