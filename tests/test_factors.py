"""Tests for ALS factorization results, query plans and temporary file cleanup."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.ml.recommendation import ALS
from pyspark.sql import SparkSession

from cartlift.operators import factors
from cartlift.operators.factors import als_fit, item_vectors
from cartlift.session import (
    changed_settings,
    get_task_slots,
    create_shuffle_cleanup_session,
)
from cartlift.sources.storage import TableStore
from tests.support import assert_rows, get_executed_plan, rows_of

MATRIX_SCHEMA = "user_id long, item_id long, strength double"


def make_skewed_matrix(spark):
    """Build an interaction matrix with contiguous zero-based IDs.

    Interaction counts range from below six to above six for both users and items.
    """
    rng = random.Random(2)
    pairs = {(user, user % 40) for user in range(80)}
    pairs |= {
        (user, item) for user in range(80) for item in rng.sample(range(20), user % 12)
    }
    return spark.createDataFrame(
        [(*pair, rng.uniform(0.01, 3)) for pair in sorted(pairs)], MATRIX_SCHEMA
    )


@pytest.mark.parametrize(
    "task_pairs", [50_000, 100], ids=["one block", "several blocks"]
)
def test_factors_match_mllib(spark, monkeypatch, task_pairs):
    monkeypatch.setattr(factors, "MIN_TASK_PAIRS", task_pairs)
    matrix = make_skewed_matrix(spark)
    ratings_df = matrix.selectExpr(
        "user_id AS user", "item_id AS item", "40 + strength AS rating"
    )
    als = ALS(implicitPrefs=True, rank=6, maxIter=7, regParam=0.05, seed=42)
    model = als.setNumBlocks(get_task_slots(spark)).fit(ratings_df)
    expected = rows_of(model.itemFactors) + rows_of(model.userFactors)
    actual = rows_of(als_fit(matrix, factors=6, iterations=7))
    assert [row[1] for row in actual] == [row[0] for row in expected]
    assert np.allclose(
        [row[2] for row in actual], [row[1] for row in expected], atol=1e-5
    )


def test_temporary_files_are_cleaned_up_between_iterations(spark, monkeypatch):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    shuffle_files = []
    stores = []
    original_write = TableStore.write_parquet

    def spy_write_parquet(store, name, *args):
        written_df = original_write(store, name, *args)
        if name == "items":
            shuffle_files.append(set(local_dir.glob("blockmgr-*/*/shuffle_*.data")))
            stores.append(store)
        return written_df

    monkeypatch.setattr(TableStore, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(factors, "MAX_CHAINED_ITERATIONS", 1)
    factors_df = als_fit(make_skewed_matrix(spark), factors=6, iterations=8)
    assert shuffle_files[0]
    # Spark deletes shuffle files asynchronously, so files from the latest writes may still exist.
    assert not (set().union(*shuffle_files[1:5]) - shuffle_files[0]) & shuffle_files[-1]
    assert [store.exists() for store in stores] == [False] * 7 + [True]
    assert factors_df.sparkSession is spark
    assert SparkSession.active()._jsparkSession == spark._jsparkSession


def test_factors_are_zero_without_positive_strengths(spark):
    factors_df = als_fit(
        spark.createDataFrame([(1, 2, 0.0)], MATRIX_SCHEMA), factors=2, iterations=2
    )
    assert_rows(factors_df, [("user", 1, [0.0, 0.0]), ("item", 2, [0.0, 0.0])])


def test_item_vectors_does_not_rerun_solver_or_aggregation(spark):
    matrix = make_skewed_matrix(spark)
    plan = get_executed_plan(
        item_vectors(als_fit(matrix, factors=2, iterations=1), matrix)
    )
    assert "collect_list" not in plan
    assert plan.count("MapInArrow") == 1


def test_shuffle_cleanup_session_inherits_config_without_changing_parent(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        cleanup_session = create_shuffle_cleanup_session(spark)
    assert cleanup_session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (cleanup_session.conf.get(cleanup_key), spark.conf.get(cleanup_key)) == (
        "true",
        "false",
    )
