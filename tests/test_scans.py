"""Tests for predicate pushdown and column pruning in Parquet scans."""

import re

import pytest

from cartlift.functions.times import to_epoch_millis
from cartlift.operators.splits import STUDY_CUT
from cartlift.plans import data_quality, exploration, monitoring
from cartlift.plans.study_data import StudyData
from cartlift.session import changed_settings
from tests.support import get_executed_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: (.*), ReadSchema", get_executed_plan(df))
    )


def test_period_filters_are_pushed_down_on_raw_timestamp(spark, tiny_shop):
    split = StudyData(spark, tiny_shop).events_with_holdout()
    filters = get_pushed_filters(split.labels)
    assert f"GreaterThanOrEqual(timestamp,{to_epoch_millis(STUDY_CUT)})" in filters
    assert f"LessThan(timestamp,{to_epoch_millis(split.holdout_start)})" in filters
    assert "In(property" in filters


def test_cart_summary_pushes_down_event_filter_and_prunes_columns(spark, tiny_shop):
    summary_df = exploration.carts_per_user_summary(spark, tiny_shop)
    assert "EqualNullSafe(event,addtocart)" in get_pushed_filters(summary_df)
    assert "ReadSchema: struct<visitorid:bigint,event:string>" in get_executed_plan(
        summary_df
    )


def test_lookups_and_latency_reports_push_down_filters(spark, tiny_shop):
    lookup_df = data_quality.lookup_events(spark, tiny_shop, user=13)
    assert "EqualTo(visitorid,13)" in get_pushed_filters(lookup_df)
    latency_df = monitoring.mean_latency(spark, tiny_shop)
    assert "EqualTo(endpoint,/recommendations)" in get_pushed_filters(latency_df)
