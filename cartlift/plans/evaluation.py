"""Evaluation of popular-item and stored personalized recommendations on the study's test period.

Reports with a ``counting`` column contain two variants: 'rows' counts every occurrence of an
item, and 'pairs' counts each distinct user-item pair once.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from cartlift.operators import evaluation, popularity, ranking, splits
from cartlift.operators.candidates import filter_events_by_users
from cartlift.operators.cleaning import clean_events, normalize_columns
from cartlift.operators.joins import semi_join, union_labelled
from cartlift.operators.serving import StoredLists, blended_recs
from cartlift.plans.preparation import DEFAULT_RUN
from cartlift.plans.study_data import DEFAULT_CUT, StudyData, split_filtered_events
from cartlift.session import run_concurrently
from cartlift.sources import schemas
from cartlift.sources.run_records import read_record, write_record
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore, materialize


def cold_events_vs_popular(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Return cold-start users' events, flagged by whether the item is in the popular list."""
    study = StudyData(spark, data_dir, cut)
    split = study.events()
    cold_users = splits.cold_users(split.labelled(), study.tasks)
    events = semi_join(split.test, cold_users, "user_id", by_hash=True)
    flagged = evaluation.flag_popular_items(events, study.popular_items())
    return flagged.select("timestamp", "user_id", "event", "item_id", "hit")


def cold_hit_ratio(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute the popular list's hit ratio for each cold-start user."""
    study = StudyData(spark, data_dir, cut)
    return evaluation.cold_hit_ratio(
        study.events().labelled(), study.popular_items(), study.tasks
    )


def popular_list_metrics(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute the popular list's recall and coverage for cold-start users."""
    return evaluation.popular_list_metrics(cold_hit_ratio(spark, data_dir, cut=cut))


def top_k_per_user(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return each user's top ``k`` stored recommendations, with and without deduplication."""
    recs = _union_row_and_pair_reports(
        partial(ranking.top_k_per_user, ShopDataset(spark, data_dir).scores(), k)
    )
    return recs.select("counting", "user_id", "rank", "item_id", "score")


def label_recs_vs_truth(
    spark: SparkSession, data_dir: str, *, k: int = 5, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Label top recommendations and holdout events as true/false positives or false negatives."""
    study = StudyData(spark, data_dir, cut)
    return evaluation.label_recs_vs_truth(
        *_get_history_and_ground_truth(study), study.shop.scores(), k
    )


def precision_recall_at_k(
    spark: SparkSession, data_dir: str, *, k: int = 5, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute holdout precision@k and recall@k for the stored personalized recommendations."""
    study = StudyData(spark, data_dir, cut)
    history, ground_truth = _get_history_and_ground_truth(study)
    # Both report variants read the ground truth and history items, so materialize them once.
    shared_inputs = (
        history.select("item_id").distinct(),
        ground_truth.select(evaluation.PAIR),
    )
    history, ground_truth = run_concurrently(
        spark, *(partial(materialize, df) for df in shared_inputs)
    )
    scores = study.shop.scores()
    return _union_row_and_pair_reports(
        partial(evaluation.precision_recall_at_k, history, ground_truth, scores, k)
    )


def recs_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of distinct items to users in the stored personalized recommendations."""
    return evaluation.recs_coverage(ShopDataset(spark, data_dir).scores())


def flag_seen_items(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Annotate each stored recommendation with its user-item interaction count in training."""
    study = StudyData(spark, data_dir, cut)
    return evaluation.flag_seen_items(study.shop.scores(), study.events().train)


def novelty_at_k(
    spark: SparkSession, data_dir: str, *, k: int = 5, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute the share of each user's top ``k`` recommendations they did not see in training."""
    study = StudyData(spark, data_dir, cut)
    train = study.events().train
    return _union_row_and_pair_reports(
        partial(evaluation.novelty_at_k, study.shop.scores(), train, k)
    )


def backtest_blended_recs(
    spark: SparkSession, data_dir: str, *, k: int = 5, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Backtest the offline, online and blended recommendations against holdout cart events."""
    study = StudyData(spark, data_dir, cut)
    shop = study.shop
    split = study.raw.with_holdout(study.end).then(_to_live_events)
    carts = materialize(study.keep(split.holdout.filter(col("event") == schemas.CART)))
    live_events = study.keep(filter_events_by_users(split.history, carts))
    stored_lists = StoredLists.prepare(
        shop.scores(), study.popular_items(), shop.neighbours(), k
    )
    recs = blended_recs(carts.select("user_id").distinct(), live_events, stored_lists)
    return evaluation.compare_lists(recs.drop("source"), carts, k)


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: str = DEFAULT_RUN,
    cut: str = DEFAULT_CUT,
) -> DataFrame:
    """Record metrics for the popular and stored personalized lists; return one column per model."""
    study = StudyData(spark, data_dir, cut)
    output_store = TableStore.for_output(spark, output_dir)
    # Every metric reads the filtered events, so materialize them to run the item join only once.
    events = clean_events(study.shop.events()).select("timestamp", "user_id", "item_id")
    split = split_filtered_events(materialize(study.keep(events)), cut)
    popular_items = popularity.top_items_by_users(
        split.train, popularity.POPULAR_LIST_LENGTH
    )
    record_metrics(output_store, run, split, popular_items, study.shop.scores())
    return read_metrics(output_store, run)


def record_metrics(
    output_store: TableStore,
    run: str,
    split: splits.TimeSplit,
    popular_items: DataFrame,
    recs: DataFrame,
) -> None:
    """Evaluate both models on a train/labels/holdout split and write a JSON object per model."""
    metrics = evaluation.model_metrics(
        evaluation.popular_list_metrics(
            evaluation.cold_hit_ratio(split.labelled(), popular_items)
        ),
        evaluation.precision_recall_at_k(split.history, split.holdout, recs),
        evaluation.recs_coverage(recs),
        evaluation.novelty_at_k(recs, split.train),
    )
    write_record(output_store, "metrics", run, metrics, partition_by="model")


def read_metrics(output_store: TableStore, run: str) -> DataFrame:
    """Read a run's recorded metrics, with one row per metric and one column per model."""
    schema = schemas.schema(schemas.METRICS, model=schemas.STRING)
    return evaluation.metrics_by_model(
        read_record(output_store, "metrics", run, schema)
    )


def _get_history_and_ground_truth(study: StudyData) -> tuple[DataFrame, DataFrame]:
    """Return the history and the filtered holdout events.

    The history is only used to look up ground-truth items, so it needs no filtering.
    """
    split = study.raw.with_holdout(study.end).then(normalize_columns)
    return split.history, study.keep(split.holdout)


def _to_live_events(raw: DataFrame) -> DataFrame:
    """Convert historical events to the live event format, preserving their exact timestamps."""
    ordering_columns = {"ts": timestamp_millis("timestamp"), "seq": lit(0)}
    return normalize_columns(raw).withColumns(ordering_columns)


def _union_row_and_pair_reports(build_report: Callable[[bool], DataFrame]) -> DataFrame:
    return union_labelled(
        "counting", {"rows": build_report(False), "pairs": build_report(True)}
    )
