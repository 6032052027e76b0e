"""Ranker pipeline steps shared by retraining and the offline study.

A candidate builder selects candidates from a feature table split into train, labels and holdout,
then attaches user features. The study computes these from each user's history; retraining computes
them from the user's own non-cart candidates.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from cartlift.operators import candidates
from cartlift.operators.encoding import encode_ids, read_dictionaries
from cartlift.operators.ranker import Ranker
from cartlift.operators.ranking import rank_per_user
from cartlift.operators.splits import TimeSplit
from cartlift.session import run_concurrently
from cartlift.sources import schemas
from cartlift.sources.storage import TableStore, materialize

CandidateBuilder = Callable[[TimeSplit], DataFrame]

STUDY_SAMPLE_SEED = 42
RETRAINING_SAMPLE_SEED = 0


def study_training_rows(split: TimeSplit, negatives_per_user: int = 1) -> DataFrame:
    """Build the training set, with user features from the preceding training period."""
    sample = _sample_training_candidates(split, negatives_per_user, STUDY_SAMPLE_SEED)
    history = candidates.filter_events_by_users(split.train, sample)
    return candidates.attach_user_features(sample, history)


def study_ranking_rows(split: TimeSplit) -> DataFrame:
    """Return holdout users' historical events, with user features from all of those events."""
    candidates_df = _build_ranking_candidates(split)
    return candidates.attach_user_features(candidates_df, candidates_df)


def build_study_holdout_set(split: TimeSplit) -> DataFrame:
    """Return the holdout events, with user features from all events before the holdout."""
    return candidates.attach_user_features(
        split.holdout, _build_ranking_candidates(split)
    )


def retraining_training_rows(
    split: TimeSplit, negatives_per_user: int = 1
) -> DataFrame:
    """Build the training set, with user features from each user's sampled negatives."""
    sample = _sample_training_candidates(
        split, negatives_per_user, RETRAINING_SAMPLE_SEED
    )
    return candidates.attach_nontarget_user_features(sample)


def retraining_ranking_rows(split: TimeSplit) -> DataFrame:
    """Return holdout users' historical events, with user features from the non-cart events."""
    return candidates.attach_nontarget_user_features(_build_ranking_candidates(split))


def write_candidates(
    store: TableStore,
    split: TimeSplit,
    dictionaries: Callable[[], DataFrame],
    **builders: CandidateBuilder
) -> list[DataFrame]:
    """Run the builders and ``dictionaries`` concurrently, then write one table per builder.

    IDs are encoded last, when the row count is smallest.
    """
    build_jobs = (partial(builder, split) for builder in builders.values())
    dictionaries_df, *tables = run_concurrently(store.spark, dictionaries, *build_jobs)

    def encode_and_write(name: str, df: DataFrame) -> DataFrame:
        encoded = encode_ids(df, dictionaries_df)
        return store.write_parquet(
            name, encoded.select(schemas.CANDIDATES.fieldNames())
        )

    write_jobs = (
        partial(encode_and_write, *table)
        for table in zip(builders, tables, strict=True)
    )
    return run_concurrently(store.spark, *write_jobs)


def fit_and_rank(store: TableStore, trees: int) -> DataFrame:
    """Fit a ranker on the stored ``training_set``, save it, and rank the stored ``ranking_set``."""
    training_df = store.read_parquet("training_set", schemas.CANDIDATES)
    ranker = Ranker.fit(training_df, read_dictionaries(store), trees)

    def write_recommendations() -> DataFrame:
        scored = ranker.score(store.read_parquet("ranking_set", schemas.CANDIDATES))
        scores = materialize(scored.select(schemas.SCORES.fieldNames()))
        return store.write_parquet("recommendations", rank_per_user(scores))

    recommendations, _ = run_concurrently(
        store.spark, write_recommendations, partial(ranker.save, store.child("ranker"))
    )
    return recommendations


def _sample_training_candidates(
    split: TimeSplit, negatives_per_user: int, seed: int
) -> DataFrame:
    return materialize(
        candidates.build_training_candidates(split.labels, negatives_per_user, seed)
    )


def _build_ranking_candidates(split: TimeSplit) -> DataFrame:
    return materialize(
        candidates.build_ranking_candidates(split.history, split.holdout)
    )
