"""Tests that jobs on the full event log avoid unnecessary sorts, joins and writes."""

import gzip
import re
import time
from functools import partial
from pathlib import Path

import pytest

from cartlift.operators import grouping
from cartlift.plans import evaluation, preparation, retraining
from cartlift.session import changed_settings, run_concurrently
from cartlift.sources import schemas
from cartlift.sources.storage import TableStore, materialize
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def writes(monkeypatch) -> list[tuple[TableStore, str, bool]]:
    """Record each Parquet write's store, table name and whether shuffle cleanup is enabled."""
    calls = []
    original_write = TableStore.write_parquet

    def spy_write_parquet(store, name, df, partition_by=None):
        # Use the JVM session: in Python, MLlib DataFrames report the default session regardless
        # of which session executes them.
        conf = df._jdf.sparkSession().conf()
        cleanup_enabled = conf.get(
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        )
        calls.append((store, name, cleanup_enabled == "true"))
        return original_write(store, name, df, partition_by)

    monkeypatch.setattr(TableStore, "write_parquet", spy_write_parquet)
    return calls


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 100)


def has_fixed_user_partitions(df) -> bool:
    """Return whether all shuffles by user have a fixed partition count that AQE won't coalesce."""
    shuffle_pattern = (
        r"Exchange hashpartitioning\((?:item_id#\w+, )?user_id#[^)]*\), (\w+)"
    )
    return set(re.findall(shuffle_pattern, get_executed_plan(df))) == {
        "REPARTITION_BY_NUM"
    }


def sorts_events_by_item(df) -> bool:
    return "Sort [~item_id" in get_executed_plan(df)


def test_common_users_does_not_sort_events(spark, awkward_shop):
    assert not sorts_events_by_item(preparation.common_users(spark, awkward_shop))


def test_split_user_overlap_does_not_sort_events(spark, awkward_shop):
    assert not sorts_events_by_item(preparation.split_user_overlap(spark, awkward_shop))


def test_split_tail_days_writes_without_sorting_events(
    spark, awkward_shop, monkeypatch
):
    calls = []
    original_write = TableStore.write_parquet

    def spy_write_parquet(store, name, df, partition_by):
        max_writers = int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        calls.append((sorts_events_by_item(df), max_writers > 3))
        return original_write(store, name, df, partition_by)

    monkeypatch.setattr(TableStore, "write_parquet", spy_write_parquet)
    retraining.split_tail_days(spark, awkward_shop)
    assert calls == [(False, True)]


def test_cold_users_does_not_sort_events(spark, awkward_shop, monkeypatch):
    monkeypatch.setattr(TableStore, "write_csv", lambda store, name, df: df)
    assert not sorts_events_by_item(preparation.cold_users(spark, awkward_shop))


def test_popular_list_metrics_does_not_sort_events(spark, awkward_shop):
    assert not sorts_events_by_item(
        evaluation.popular_list_metrics(spark, awkward_shop)
    )


def test_cold_hit_ratio_does_not_sort_events(spark, awkward_shop):
    assert not sorts_events_by_item(evaluation.cold_hit_ratio(spark, awkward_shop))


def test_cold_events_vs_popular_does_not_sort_events(spark, awkward_shop):
    assert not sorts_events_by_item(
        evaluation.cold_events_vs_popular(spark, awkward_shop)
    )


def test_splits_are_encoded_once_and_stored_compressed(spark, awkward_shop, out):
    encoded_df = preparation.split_and_encode(spark, awkward_shop, out.path)
    assert "Join" not in get_executed_plan(encoded_df)
    for table in ("train_events", "test_events"):
        with gzip.open(min(Path(out.path, table).glob("part-*")), "rt") as file:
            assert (
                file.readline().strip().split(",")
                == schemas.ENCODED_EVENTS.fieldNames()
            )


def test_concurrent_splits_do_not_reset_each_others_config(
    spark, awkward_shop, monkeypatch
):
    delays, observed_max_writers = [3, 1.5], []

    def fake_slow_write(store, name, df, partition_by):
        time.sleep(delays.pop())
        observed_max_writers.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        return df

    monkeypatch.setattr(TableStore, "write_parquet", fake_slow_write)
    run_split = partial(retraining.split_tail_days, spark, awkward_shop)
    run_concurrently(spark, run_split, run_split)
    assert observed_max_writers == ["4", "4"]
