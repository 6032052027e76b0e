"""Tests that operators return complete, exact results and distribute work under key skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from cartlift.operators import grouping, ordering
from cartlift.operators.copies import COPIES_PER_CHUNK, repeat_rows
from cartlift.operators.joins import join_skewed, semi_join
from cartlift.operators.quality import duplicate_rows
from cartlift.session import changed_settings
from cartlift.sources.storage import materialize
from tests.support import assert_rows, get_executed_plan

NUM_ROWS = 240_000
# Make adaptive query execution treat a small table as a large one.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where key 0 has half the rows, two thirds of which are duplicates."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).otherwise(row_id % 5_000)
    score = when(row_id % 3 > 0, 0).otherwise(F.hash(row_id) % 1_000)
    with changed_settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(0, NUM_ROWS, 1, 12).select(
            key.alias("key"), score.alias("score")
        )


def test_add_row_number_matches_window_function_and_splits_hot_key(skewed, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordering, "materialize", spy_materialize)
    numbered_df = ordering.add_row_number(skewed, "key", [desc("score")])
    window = Window.partitionBy("key").orderBy(desc("score"))
    expected_df = skewed.withColumn("rank", row_number().over(window))
    assert numbered_df.count() == NUM_ROWS
    assert expected_df.exceptAll(numbered_df).isEmpty()

    [sliced_df] = materialized_dfs
    assert (
        sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 10
    )


def test_weighted_running_totals_carry_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 100)
    df = spark.range(5_000).withColumn("key", col("id") % 2)
    totals_df = ordering.add_range_partitioned_total(
        df, "key", ["id"], "total", col("id") % 7
    )
    expected = [
        (i, i % 2, sum(j % 7 for j in range(i % 2, i + 1, 2))) for i in range(5_000)
    ]
    assert_rows(totals_df, expected)


def test_add_row_number_distributes_highly_compressible_duplicates(spark):
    duplicates_df = materialize(
        spark.range(0, NUM_ROWS, 1, 8).selectExpr("1 AS key", "0.5D AS score")
    )
    with changed_settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        numbered_df = ordering.add_row_number(duplicates_df, "key", ["score"])
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("rank"))
        .collect()
    )
    assert (
        sum(rank_sum for _, _, rank_sum in partition_stats)
        == NUM_ROWS * (NUM_ROWS + 1) / 2
    )
    assert max(row_count for _, row_count, _ in partition_stats) <= NUM_ROWS / 4


@pytest.mark.parametrize("k", [3, 2_000])
def test_top_k_per_group_for_small_and_large_k(skewed, k):
    top_k_df = ordering.top_k_per_group(skewed, "key", [desc("score")], k)
    hot_key_scores = sorted(
        (row.score for row in skewed.filter("key = 0").collect()), reverse=True
    )
    assert_rows(
        top_k_df.filter("key = 0").select("rank", "score"),
        enumerate(hot_key_scores[:k], 1),
    )


def test_hot_key_is_split_when_joined_to_its_own_aggregate(skewed):
    joined_df = join_skewed(skewed, skewed.groupBy("key").count(), "key")
    totals_df = joined_df.groupBy("key").agg(F.sum(col("score") * col("count")))
    assert len(totals_df.collect()) == 2_501
    assert "skew=true" in get_executed_plan(totals_df)


def test_top_k_after_skew_join_applies_partial_limit_before_shuffle(skewed):
    joined_df = semi_join(skewed, skewed, "key")
    top_k_df = ordering.top_k_per_group(joined_df, "key", ["score"], 1)
    assert len(top_k_df.collect()) == 2_501
    assert "skew=true" in get_executed_plan(top_k_df)
    assert re.search(r"WindowGroupLimit .*, Partial", get_executed_plan(top_k_df))


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = {
        1: 25 * COPIES_PER_CHUNK + 1,
        2: COPIES_PER_CHUNK,
        3: 1,
        4: 0,
        5: -1,
        None: 2,
    }
    df = spark.createDataFrame(counts.items(), "id long, times long")
    repeated_df = repeat_rows(df, col("times")).withColumn("task", spark_partition_id())
    assert_rows(
        repeated_df.groupBy("id").count(), [row for row in counts.items() if row[1] > 0]
    )
    n_tasks = repeated_df.filter("id = 1").select("task").distinct().count()
    assert n_tasks >= min(2, spark.sparkContext.defaultParallelism)


def test_duplicate_and_distinct_counts_sum_to_total(skewed):
    assert duplicate_rows(skewed).count() + skewed.distinct().count() == NUM_ROWS


def test_repeat_rows_avoids_shuffle_for_small_counts(spark):
    assert "Exchange" not in get_executed_plan(repeat_rows(spark.range(100), col("id")))


def test_count_per_key_is_exact_and_splits_hot_key(skewed, monkeypatch):
    repartitioned_dfs = []
    original_deal_by = grouping.deal_by

    def spy_deal_by(*args):
        repartitioned_dfs.append(original_deal_by(*args))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(grouping, "deal_by", spy_deal_by)
    monkeypatch.setattr(grouping, "TASK_ROWS", NUM_ROWS // 24)
    df = skewed.withColumn("key", nullif("key", lit(1)))
    is_zero = col("score") == 0
    counts_df = grouping.count_per_key(df, "key", None, total=lit(True), zeros=is_zero)
    expected_df = df.groupBy("key").agg(count("*"), count_if(is_zero))
    assert_rows(counts_df, map(tuple, expected_df.collect()))
    partition_sizes = [
        row["count"]
        for row in repartitioned_dfs[0].groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) >= 24
    assert max(partition_sizes) < NUM_ROWS / 4
