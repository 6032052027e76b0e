"""Tests for evaluation metrics reports."""

import json

import pytest
from cartlift.plans.evaluation import metrics_report, read_metrics
from cartlift.sources import schemas
from tests.support import assert_same_rows, rows_of

PAIRS_SCHEMA = "user_id long, item_id long"


def scored(spark, items_by_user):
    rows = [
        (user, item, 1 - rank / 10)
        for user, items in items_by_user.items()
        for rank, item in enumerate(items)
    ]
    return spark.createDataFrame(rows, schemas.SCORES)


def test_rerun_overwrites_only_its_own_partition(
    spark, tiny_shop, awkward_shop, out, tmp_path
):
    first_rows = rows_of(metrics_report(spark, tiny_shop, out.path, run="first"))
    second_df = metrics_report(spark, awkward_shop, out.path, run="second")
    assert rows_of(read_metrics(out, "first")) == first_rows != rows_of(second_df)
    assert_same_rows(
        metrics_report(spark, awkward_shop, out.path, run="first"), second_df
    )

    [file] = tmp_path.glob("out/metrics/run=first/model=final_recs/*.json")
    assert list(json.loads(file.read_text())) == schemas.METRICS.fieldNames()
