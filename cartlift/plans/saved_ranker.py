"""Jobs that evaluate a saved ranker and score new events without retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cartlift.operators import candidates, features
from cartlift.operators.cleaning import clean_events
from cartlift.operators.ordering import add_row_number
from cartlift.operators.ranker import Ranker
from cartlift.operators.score_quality import score_quality
from cartlift.plans import recommenders
from cartlift.plans.ingestion import ingest_lines
from cartlift.plans.preparation import DEFAULT_RUN
from cartlift.plans.study_data import DEFAULT_CUT, StudyData
from cartlift.sources import schemas
from cartlift.sources.run_records import check_run_name, write_record
from cartlift.sources.storage import TableStore, materialize


def ranker_holdout_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: str = DEFAULT_RUN,
    trees: int = recommenders.STUDY_TREES,
    cut: str = DEFAULT_CUT,
) -> DataFrame:
    """Train and save the ranker, and record its AUC, log loss, calibration and acceptance."""
    check_run_name(run)
    store = TableStore.for_output(spark, output_dir)
    scored = recommenders.ranker_holdout_scores(
        spark, data_dir, store.path, trees=trees, cut=cut
    )
    report = materialize(score_quality(scored))
    write_record(store, "ranker_quality", run, report)
    return report


def score_delivery(
    spark: SparkSession, data_dir: str, ranker_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all events of the users in a new batch with a saved ranker, without retraining it.

    Ratings and user features include the new events. Malformed lines go to ``quarantine`` in
    ``output_dir``. Batches previously ingested into that directory are also included.
    """
    ranker = Ranker.load(TableStore(spark, ranker_dir))
    study = StudyData(spark, data_dir)
    store = TableStore.for_output(spark, output_dir)
    valid_lines = ingest_lines(study.shop.table("event_csv_lines"), store).filter(
        "is_valid"
    )
    new_events = clean_events(valid_lines.select(schemas.RAW_EVENTS.fieldNames()))
    all_events = clean_events(study.shop.events()).unionByName(new_events)
    table = features.FeatureTable.build(all_events, study.catalogue())

    user_events = candidates.filter_events_by_users(
        all_events, table.describe(new_events)
    )
    features_df = materialize(table.describe(user_events))
    scored = ranker.score_events(
        candidates.attach_user_features(features_df, features_df)
    )
    scores = materialize(scored.select(*schemas.CANDIDATES.fieldNames(), "score"))
    sort_keys = [desc("score"), "item_id", "timestamp", "target", "istransaction"]
    return store.write_parquet(
        "refreshed_recommendations", add_row_number(scores, "user_id", sort_keys)
    )


def refresh_with_saved_ranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trees: int = recommenders.STUDY_TREES,
    cut: str = DEFAULT_CUT,
) -> DataFrame:
    """Train and save the study's ranker without the new batch, then run ``score_delivery``."""
    store = TableStore.for_output(spark, output_dir)
    recommenders.fit_ranker(StudyData(spark, data_dir, cut), store, trees).save(
        store.child("ranker")
    )
    return score_delivery(spark, data_dir, store.path_of("ranker"), store.path)
