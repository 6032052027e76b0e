"""Data preparation for the offline study: features, splits, ID dictionaries and candidates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from cartlift.operators import behaviour, candidates, encoding, popularity, splits
from cartlift.operators.cleaning import clean_events
from cartlift.operators.joins import join_skewed, union_labelled
from cartlift.plans.ranker_steps import study_ranking_rows, study_training_rows
from cartlift.plans.study_data import DEFAULT_CUT, StudyData, start_of_day
from cartlift.session import run_concurrently, repartition_if_needed
from cartlift.sources import schemas
from cartlift.sources.run_records import check_run_name, write_record
from cartlift.sources.storage import TableStore, materialize

DEFAULT_RUN = "study"
# Uncompressed, the feature table and its splits are many times larger than the event log.
CSV_COMPRESSION = "gzip"


def research_event_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    compression: str = "none",
) -> DataFrame:
    """Export the study's feature table as CSV."""
    table = StudyData(spark, data_dir).feature_table
    features_df = table.describe(repartition_if_needed(table.events))
    return TableStore.for_output(spark, output_dir).write_csv(
        "study_features", features_df, compression
    )


def split_and_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run: str = DEFAULT_RUN,
    cut: str = DEFAULT_CUT,
    compression: str = CSV_COMPRESSION,
) -> DataFrame:
    """Split the features into train and test, encode IDs as dense indices, and save the results.

    ``compression`` applies to the feature, train and test CSV files; 'none' disables it.
    """
    check_run_name(run)
    store = TableStore.for_output(spark, output_dir)
    research_event_features(spark, data_dir, store.path, compression=compression)
    properties = StudyData(spark, data_dir).properties
    encoded = split_exported_features(store, properties, run, cut, compression)
    return encoded.select("split", *schemas.ENCODED_EVENTS.fieldNames())


def id_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dictionaries that map user, item, category and parent IDs to dense indices."""
    return StudyData(spark, data_dir).write_dictionaries(
        TableStore.for_output(spark, output_dir)
    )


def cold_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = DEFAULT_CUT,
) -> DataFrame:
    """Export cold-start users, who are unseen in training and need the popularity fallback."""
    study = StudyData(spark, data_dir, cut)
    users = splits.cold_users(study.events().labelled(), study.tasks)
    return TableStore.for_output(spark, output_dir).write_csv("cold_users", users)


def common_users(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Return users present in both train and test, who can get personalized recommendations."""
    study = StudyData(spark, data_dir, cut)
    return splits.common_users(study.events().labelled(), study.tasks)


def split_user_overlap(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Count events and users in train and test, including returning and new test users."""
    study = StudyData(spark, data_dir, cut)
    return splits.split_user_overlap(study.events().labelled(), study.tasks)


def target_balance(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute the cart class balance for the full log and the train, label and holdout splits."""
    study = StudyData(spark, data_dir, cut)
    all_events = clean_events(study.shop.events()).withColumn("split", lit("all"))
    scoped_events = all_events.unionByName(study.events_with_holdout().labelled())
    return behaviour.target_balance(
        scoped_events.withColumnRenamed("split", "scope"), "scope"
    )


def top_items_by_rating(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top-rated items with their first feature row, overall and for cart events."""
    get_top_items = partial(
        popularity.top_items_by_rating, StudyData(spark, data_dir).feature_table, k
    )
    return union_labelled(
        "scope", {"all": get_top_items(), "carts": get_top_items(carts_only=True)}
    )


def user_features(
    spark: SparkSession, data_dir: str, *, cut: str = DEFAULT_CUT
) -> DataFrame:
    """Compute each user's activity span, event count and popularity affinity on the train split."""
    study = StudyData(spark, data_dir, cut)
    rated_events = join_skewed(
        clean_events(study.raw.train), materialize(study.ratings()), "item_id"
    )
    return candidates.user_features(rated_events)


def class_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: str = DEFAULT_CUT,
    negatives_per_user: int = 1,
) -> DataFrame:
    """Compute balanced class weights for the ranker's training sample."""
    labels = StudyData(spark, data_dir, cut).events_with_holdout().labels
    return candidates.sample_class_weights(labels, negatives_per_user)


def training_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = DEFAULT_CUT,
    negatives_per_user: int = 1,
) -> DataFrame:
    """Write the training set: label-period cart events plus sampled negatives for their users."""
    store = TableStore.for_output(spark, output_dir)
    builder = partial(study_training_rows, negatives_per_user=negatives_per_user)
    [training_df] = StudyData(spark, data_dir, cut).write_candidates(
        store, training_set=builder
    )
    return training_df


def ranking_candidates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cut: str = DEFAULT_CUT,
) -> DataFrame:
    """Write the ranking set: all historical events of users active in the holdout period."""
    study = StudyData(spark, data_dir, cut)
    store = TableStore.for_output(spark, output_dir)
    [ranking_df] = study.write_candidates(store, ranking_set=study_ranking_rows)
    return ranking_df


def split_exported_features(
    store: TableStore,
    properties: DataFrame,
    run: str,
    cut: str = DEFAULT_CUT,
    compression: str = "none",
) -> DataFrame:
    """Write ID dictionaries, splits, cold-start users and split sizes from the exported features.

    The CSV is parsed only once and saved as ``parsed_features``, which later stages also read.
    """
    exported = store.read_csv("study_features", schemas.EVENT_FEATURES)
    features_df = store.write_parquet("parsed_features", exported)
    split = splits.split_at_date(features_df, start_of_day(cut))
    split_sizes = split.labelled().agg(
        count_if(col("split") == splits.TRAIN).alias("train_size"),
        count_if(col("split") == splits.TEST).alias("test_size"),
        lit(schemas.ENCODED_EVENTS.fieldNames()).alias("columns"),
    )
    dictionaries, *_ = run_concurrently(
        store.spark,
        lambda: encoding.write_dictionaries(
            store, encoding.id_dictionaries(features_df, properties)
        ),
        partial(store.write_csv, "cold_users", splits.cold_users(split.labelled())),
        partial(write_record, store, "split_sizes", run, split_sizes),
    )
    encoded = split.then(partial(_encode_features, dictionaries=dictionaries))
    train_df, test_df = run_concurrently(
        store.spark,
        partial(store.write_csv, "train_events", encoded.train, compression),
        partial(store.write_csv, "test_events", encoded.test, compression),
    )
    combined_df = union_labelled(
        "split", {splits.TRAIN: train_df, splits.TEST: test_df}
    )
    return combined_df.select(*train_df.columns, "split")


def _encode_features(rows: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Encode the four ID columns, hash-joining the two large dictionaries to avoid sorting events.

    Items are joined first: a large export is ordered by item, so that shuffle compresses best.
    """
    rows = encoding.encode_ids(
        rows, dictionaries.hint("shuffle_hash"), ["item_id", "user_id"]
    )
    rows = encoding.encode_ids(rows, dictionaries, ["categoryid", "parentid"])
    return rows.select(schemas.ENCODED_EVENTS.fieldNames())
