"""Tests for as-of joins and interval lookups against a brute-force search."""

import random

from cartlift.operators.as_of import interval_min_max, as_of_join
from tests.support import assert_rows


def test_as_of_join_finds_latest_prior_fact_across_periods(spark):
    rng = random.Random(0)
    rows = [(rng.choice([0, 0, 1, 2, 3]), rng.randint(-99, 99)) for _ in range(300)]
    facts = [(rng.choice([0, 0, 0, 1, 2]), rng.randint(-60, 60), n) for n in range(80)]

    def get_latest_value(key, time):
        prior_facts = [fact for fact in facts if fact[0] == key and fact[1] < time]
        return max(prior_facts)[-1] if prior_facts else None

    result_df = as_of_join(
        spark.createDataFrame(rows, "key long, time long"),
        spark.createDataFrame(facts, "key long, time long, value long"),
        keys=["key"],
        time="time",
        name="value",
        period=7,
    )
    assert_rows(result_df, [(*row, get_latest_value(*row)) for row in rows])


def test_interval_min_max_aggregates_intervals_containing_each_time(spark):
    rng = random.Random(1)
    starts = [rng.randint(-200, 200) for _ in range(60)]
    intervals = [
        (s, s + rng.choice([0, 1, 2, 7, 16, 33, 64]), rng.randint(1, 99))
        for s in starts
    ]
    values_by_time = {
        t: [v for s, e, v in intervals if s <= t < e] for t in range(-210, 280)
    }
    result_df = interval_min_max(
        spark.range(-210, 280).toDF("time"),
        spark.createDataFrame(intervals, "start long, end long, value long"),
        longest=64,
    )
    assert_rows(
        result_df,
        [(t, min(vals), max(vals)) for t, vals in values_by_time.items() if vals],
    )
