"""Test reports against hand-computed results on a small shop dataset.

All rows are synthetic. Items 10, 20 and 30 have a common property, 40 has only a rare one, and 50
has none. They have 5, 3, 1, 1 and 2 events, so the first three have ratings of 1, 0.5 and 0.
"""

import math
from datetime import date, datetime

import pytest

from cartlift.cli import discover_jobs
from cartlift.plans.live_tables import update_live_table
from cartlift.sources import schemas
from tests.support import assert_rows, millis, utc, write_shop, write_table

MONDAY, CUT, SUNDAY = map(
    millis, ["2015-08-31 23:59:59.999", "2015-09-01", "2015-09-06 05:30"]
)
HOLDOUT_START = millis("2015-09-03 05:30")
OBSERVED = millis("2015-08-01")

EVENTS = [
    (MONDAY, 1, "view", 10, None),
    (MONDAY, 1, "view", 10, None),
    (MONDAY, 2, "view", 20, None),
    (MONDAY, 2, "transaction", 20, 0),
    (CUT, 2, "addtocart", 10, None),
    (CUT, 3, "addtocart", 50, None),
    (CUT, 3, "transaction", 40, 7),
    (HOLDOUT_START - 1, 4, "view", 10, None),
    (HOLDOUT_START, 4, "addtocart", 30, None),
    (SUNDAY, 4, "addtocart", 20, None),
    (SUNDAY, 5, "View", 10, None),
    (SUNDAY, 6, "view", 50, None),
]
PROPERTIES_A = [
    (OBSERVED, 10, "categoryid", "3"),
    (OBSERVED, 10, "available", "0"),
    (OBSERVED, 20, "categoryid", "4"),
    (OBSERVED, 30, "790", None),
]
PROPERTIES_B = [
    (CUT, 10, "available", "1"),
    (CUT, 10, "categoryid", "3"),
    (CUT, 40, "1010", ""),
]
TREE = [(1, None), (2, 1), (3, 2), (4, 9), (5, 1)]

BLENDED, OFFLINE, ONLINE = (
    f"/recommendations{suffix}" for suffix in ("", "_offline", "_online")
)
NOON = datetime(2015, 9, 20, 12)
NEXT_MINUTE = datetime(2015, 9, 20, 12, 1)
REQUESTS = [
    (1, utc("2015-09-20 12:00:00"), BLENDED, 1, 5, 0.1),
    (2, utc("2015-09-20 12:00:30"), BLENDED, None, 5, 0.9),
    (3, utc("2015-09-20 12:00:59.999999"), BLENDED, 9, 0, None),
    (4, utc("2015-09-20 12:01:00"), BLENDED, 1, None, 10.0),
    (5, utc("2015-09-20 12:01:00"), BLENDED, 9, 5, 13.0),
    (6, utc("2015-09-20 12:01:00"), BLENDED, None, 5, math.inf),
    (7, utc("2015-09-20 12:01:00"), OFFLINE, 1, 5, 0.2),
    (8, utc("2015-09-20 12:01:00"), ONLINE, 9, 5, 0.2),
]
SCORES = [(1, 10, 0.5), (1, 10, 0.5), (1, 20, 0.9), (2, 30, 0.1)]
NEIGHBOURS = [
    (10, None, 1.0),
    (10, 30, 0.5),
    (10, 20, 0.5),
    (10, 10, -0.1),
    (10, 40, -0.2),
]
LIVE_EVENTS = [
    (1, utc("2015-09-20"), 2, 10),
    (2, utc("2015-09-20"), 3, 10),
    (3, utc("2015-09-20"), 3, 20),
]
CARTS = [
    ("12:00:00", 1, 10),
    ("12:01:00", 1, 10),
    ("12:09:00", 1, 10),
    ("12:09:00", 9, 30),
]
CSV_LINES = [
    ("new.csv", line_no, f"{millis(f'2015-09-20 {time}')},{user},addtocart,{item},")
    for line_no, (time, user, item) in enumerate(CARTS, 1)
]

AT_MONDAY = datetime(2015, 8, 31, 23, 59)
AT_CUT = datetime(2015, 9, 1)
AT_HOLDOUT = datetime(2015, 9, 3, 5, 30)
AT_SUNDAY = datetime(2015, 9, 6, 5, 30)
JOBS = discover_jobs()


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        visitor_events=EVENTS,
        item_properties_a=PROPERTIES_A,
        item_properties_b=PROPERTIES_B,
        category_tree=TREE,
        request_log=REQUESTS,
        stored_scores=SCORES,
        stored_neighbours=NEIGHBOURS,
        live_events=LIVE_EVENTS,
        event_csv_lines=CSV_LINES,
    )


def test_top_items_are_truncated_to_k_despite_ties(spark, shop):
    top_items_df = JOBS["top_items_by_cart_users"](spark, shop, k=3)
    assert_rows(top_items_df, [(10, 1, 1, True), (20, 1, 2, True), (30, 1, 3, False)])


def test_empty_string_and_zero_are_not_counted_as_null(spark, shop):
    null_counts_df = JOBS["null_rows"](spark, shop).groupBy("table_name").count()
    assert_rows(
        null_counts_df,
        [("visitor_events", 10), ("item_properties_a", 1), ("category_tree", 1)],
    )
    column_filter = "column_name IN ('timestamp', 'transactionid', 'value', 'parentid')"
    assert_rows(
        JOBS["table_profile"](spark, shop).filter(column_filter),
        [
            ("visitor_events", "timestamp", "bigint", 12, 12, MONDAY, SUNDAY),
            ("visitor_events", "transactionid", "bigint", 12, 2, None, None),
            ("item_properties_a", "timestamp", "bigint", 4, 4, OBSERVED, OBSERVED),
            ("item_properties_a", "value", "string", 4, 3, None, None),
            ("item_properties_b", "timestamp", "bigint", 3, 3, CUT, CUT),
            ("item_properties_b", "value", "string", 3, 3, None, None),
            ("category_tree", "parentid", "bigint", 5, 4, None, None),
        ],
    )


def test_cart_is_attributed_to_latest_recommendation_strictly_before_it(spark, shop):
    attributed_df = JOBS["attribute_carts_to_recs"](spark, shop)
    assert_rows(
        attributed_df.select("line_no", "served", "request_id", "endpoint", "position"),
        [
            (1, False, None, None, None),
            (2, True, 1, BLENDED, 2),
            (3, True, 7, OFFLINE, 2),
            (4, True, None, None, None),
        ],
    )


def run_out_of_order_stream(spark, base_dir, table_name, rows, schema):
    """Return the live table after two batches, with the earlier rows arriving in the second."""
    (base_dir / "landing").mkdir()
    for batch_index, batch in enumerate([rows[3:], rows[:3]]):
        write_table(base_dir / "landing" / f"{batch_index}.parquet", batch, schema)
        result_df = update_live_table(
            spark, table_name, str(base_dir / "landing"), str(base_dir / "out")
        )
    return result_df


def test_live_latency_metrics_handle_out_of_order_batches(spark, tmp_path):
    assert_rows(
        run_out_of_order_stream(
            spark, tmp_path, "latency_metrics", REQUESTS, schemas.REQUEST_LOG
        ),
        [(NOON, 2, 0.5, 1, 1, 2, 2, 2, 2), (NEXT_MINUTE, 2, 11.5, 0, 0, 0, 0, 0, 1)],
    )


def test_live_daily_funnel_handles_out_of_order_batches(spark, tmp_path):
    assert_rows(
        run_out_of_order_stream(
            spark, tmp_path, "daily_funnel", EVENTS, schemas.RAW_EVENTS
        ),
        [
            (date(2015, 8, 31), 3, 0, 1, 0.0),
            (date(2015, 9, 1), 0, 2, 1, None),
            (date(2015, 9, 3), 1, 1, 0, 1.0),
            (date(2015, 9, 6), 1, 1, 0, 1.0),
        ],
    )
