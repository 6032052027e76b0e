"""Tests for the ranker's training samples and user features."""

from collections import Counter

import pytest

from cartlift.operators import candidates
from cartlift.sources import schemas
from tests.support import assert_rows, rows_of, utc


def test_training_sample_includes_only_users_with_cart_events(spark):
    targets_by_user = {1: [1, 1, 0, 0], 2: [0, 0], 3: [1]}
    rows = [
        (user, utc("2015-09-02"), item, 0, target)
        for user, targets in targets_by_user.items()
        for item, target in enumerate(targets)
    ]
    labels_df = spark.createDataFrame(
        rows,
        "user_id long, timestamp timestamp, item_id long, istransaction int, target int",
    )
    sample_df = candidates.build_training_candidates(labels_df)
    assert_rows(sample_df.select("user_id", "target"), [(1, 1), (1, 1), (1, 0), (3, 1)])
    assert_rows(
        candidates.balanced_class_weights(sample_df), [(1, 3, 1.0), (0, 1, 3.0)]
    )
    assert candidates.sample_negatives(labels_df, n=5).count() == 2


def test_user_features_count_whole_days(spark):
    rows = [(1, utc("2015-08-01 23:00"), 0.25), (1, utc("2015-08-08 01:00"), 1.0)]
    rows += [(2, utc("2015-08-01"), 0.1)] * 50
    events_df = spark.createDataFrame(
        rows, "user_id long, timestamp timestamp, rating double"
    )
    features_df = candidates.user_features(events_df.repartition(7))
    assert_rows(
        features_df, [(1, 6 / 7, 2, 0.625, 0.75 / 2**0.5), (2, 0.0, 50, 0.1, 0.0)]
    )
    assert features_df.filter("user_id = 2").first().rating_std == 0


def assert_valid_sample(sample_df, labels):
    """Assert that the sample has all positive rows and one negative per user with both classes."""
    columns = schemas.ENCODED_EVENTS.fieldNames()
    user_idx = columns.index("user_id")
    target_idx = columns.index("target")
    sampled = rows_of(sample_df.select(columns))
    assert [row for row in sampled if row[target_idx]] == [
        row for row in labels if row[target_idx]
    ]
    assert not Counter(sampled) - Counter(labels)
    users = [
        {row[user_idx] for row in labels if row[target_idx] == target}
        for target in (0, 1)
    ]
    assert sorted(row[user_idx] for row in sampled if not row[target_idx]) == sorted(
        users[0] & users[1]
    )
