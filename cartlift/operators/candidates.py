"""Training and scoring candidates for the ranker.

Each candidate is an event, so the same user-item pair can appear multiple times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from cartlift.functions.times import whole_days_between
from cartlift.operators.cleaning import fill_defaults
from cartlift.operators.joins import join_skewed, semi_join
from cartlift.operators.sampling import sample_per_group
from cartlift.sources.storage import materialize

USER_FEATURES = ("item_id_week", "item_viewed", "rating_avg", "rating_std")

# Within a target class, these columns determine all other feature columns.
_EVENT_KEY = ("user_id", "timestamp", "item_id", "istransaction")


def user_features(events: DataFrame) -> DataFrame:
    """Aggregate rated events into per-user features.

    ``item_id_week`` is the activity span in weeks, computed from whole days; ``item_viewed`` is the
    event count; ``rating_avg`` and ``rating_std`` are the rating mean and standard deviation.
    """
    span_days = whole_days_between(F.min("timestamp"), F.max("timestamp"))
    # Merging partial moments leaves floating-point error where the stddev should be exactly 0.
    stddev = when(F.min("rating") < F.max("rating"), stddev_samp("rating")).otherwise(
        0.0
    )
    return events.groupBy("user_id").agg(
        (span_days / 7).alias("item_id_week"),
        count("*").alias("item_viewed"),
        avg("rating").alias("rating_avg"),
        stddev.alias("rating_std"),
    )


def attach_user_features(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Add user features computed from ``history``, defaulting to 0 for users with no history."""
    joined = join_skewed(candidates, user_features(history), "user_id", "left")
    return fill_defaults(joined, *USER_FEATURES).select(
        *candidates.columns, *USER_FEATURES
    )


def attach_nontarget_user_features(candidates: DataFrame) -> DataFrame:
    """Add user features computed from the negative rows (target 0) of ``candidates``."""
    return attach_user_features(candidates, candidates.filter("target = 0"))


def filter_users_with_positives(labels: DataFrame) -> DataFrame:
    """Keep all rows for users with at least one positive (target 1)."""
    return semi_join(labels, labels.filter("target = 1"), "user_id")


def sample_negatives(labels: DataFrame, n: int = 1, seed: int = 42) -> DataFrame:
    """Randomly sample up to ``n`` negatives for each user with at least one positive."""
    negatives = filter_users_with_positives(labels).filter("target = 0")
    return sample_per_group(negatives, "user_id", n, seed, _EVENT_KEY)


def build_training_candidates(
    labels: DataFrame, n: int = 1, seed: int = 42
) -> DataFrame:
    """Return all cart events in the label period plus up to ``n`` negatives per cart user."""
    return labels.filter("target = 1").unionByName(sample_negatives(labels, n, seed))


def build_ranking_candidates(history: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return historical events for users who are active in the holdout."""
    return filter_events_by_users(history, holdout)


def filter_events_by_users(events: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep events for users who appear in ``reference_df``.

    The user ids are materialized first so that a small set can be joined without shuffling events.
    """
    users = materialize(reference_df.select("user_id").distinct())
    return join_skewed(events, users, "user_id", "left_semi")


def balanced_class_weights(sample: DataFrame) -> DataFrame:
    """Return each class's row count and the weight that balances it with the majority class."""
    counts = sample.agg(
        array(*(count_if(col("target") == t) for t in (0, 1))).alias("sizes")
    )
    return _class_weights(counts)


def sample_class_weights(labels: DataFrame, n: int = 1) -> DataFrame:
    """Compute ``balanced_class_weights`` for ``build_training_candidates`` without sampling."""
    positives, negatives = (count_if(col("target") == target) for target in (1, 0))
    user_counts = labels.groupBy("user_id").agg(
        positives.alias("carts"), negatives.alias("others")
    )
    counts = array(F.sum(least("others", lit(n))), F.sum("carts"))
    return _class_weights(user_counts.filter("carts > 0").agg(counts.alias("sizes")))


def _class_weights(counts: DataFrame) -> DataFrame:
    classes = counts.select(posexplode("sizes").alias("target", "row_count"), "sizes")
    weight = array_max("sizes") / col("row_count")
    return classes.filter("row_count > 0").select(
        "target", "row_count", weight.alias("weight")
    )
