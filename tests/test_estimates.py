"""Tests that approximate aggregates stay within their error bounds."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from cartlift.operators import popularity
from cartlift.operators.cleaning import clean_events
from cartlift.plans import exploration, monitoring
from cartlift.sources.shop import ShopDataset
from tests.support import rows_of, run_sql


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_distinct_users_per_item(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    estimates = rows_of(exploration.item_users_approx(spark, data_dir))
    sql = "SELECT itemid, count(*), count(DISTINCT visitorid) FROM visitor_events GROUP BY 1"
    exact = rows_of(run_sql(data_dir, sql))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert all(1 <= n_users <= n_events for _, n_events, n_users in estimates)

    errors = [(abs(a[2] - b[2]), b[2]) for a, b in zip(estimates, exact, strict=True)]
    assert all(error <= max(5, 0.2 * n_exact) for error, n_exact in errors)
    assert sum(
        error <= max(2, 0.05 * n_exact) for error, n_exact in errors
    ) >= 0.98 * len(errors)

    repartitioned_df = clean_events(ShopDataset(spark, data_dir).events()).repartition(
        7
    )
    assert (
        rows_of(popularity.approx_count_users_per_item(repartitioned_df)) == estimates
    )


def test_distinct_users_when_all_items_have_high_cardinality(spark):
    events_df = spark.range(1_000_000).select(
        (col("id") % 100).alias("item_id"), col("id").alias("user_id")
    )
    estimates = [
        row.users for row in popularity.approx_count_users_per_item(events_df).collect()
    ]
    assert estimates == pytest.approx([10_000] * 100, rel=0.05)


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_latency_quantiles(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    latencies = defaultdict(list)
    for endpoint, latency in rows_of(
        ShopDataset(spark, data_dir).requests()["endpoint", "latency_s"]
    ):
        if latency is not None and math.isfinite(latency):
            latencies[endpoint].append(latency)

    quantiles = rows_of(monitoring.latency_quantiles_approx(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (e, p) for e in latencies for p in (50, 95, 99)
    ]
    for endpoint, percentile, n_requests, latency in quantiles:
        values = sorted(latencies[endpoint])
        min_rank = bisect.bisect_left(values, latency) + 1
        max_rank = bisect.bisect_right(values, latency)
        tolerance = 0.001 * len(values) + 1
        assert n_requests == len(values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * percentile / 100
            <= max_rank + tolerance
        )
