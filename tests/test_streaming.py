"""Live tables match their batch counterparts regardless of batching, arrival order and restarts."""

import random
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from cartlift.operators import behaviour, monitoring
from cartlift.operators.cleaning import clean_events
from cartlift.sources import schemas
from cartlift.sources.keyed_table import KeyedTable
from cartlift.sources.shop import ShopDataset
from cartlift.streaming.live_table import read_stream
from cartlift.streaming.monitoring import stream_request_rate
from cartlift.streaming.recommendations import RECENT_ITEMS, stream_recent_items
from tests.support import assert_rows, utc, write_table


def request_rate(spark, data_dir):
    return monitoring.request_rate(
        ShopDataset(spark, data_dir).requests(), "15 seconds"
    )


def latency_metrics(spark, data_dir):
    return monitoring.latency_by_minute(ShopDataset(spark, data_dir).requests())


def daily_funnel(spark, data_dir):
    return behaviour.daily_funnel(clean_events(ShopDataset(spark, data_dir).events()))


def test_single_user_batch_updates_one_row_of_large_state_store(spark, out, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table = stream_recent_items(
        read_stream(spark, str(landing_dir), schemas.LIVE_EVENTS), out
    )
    for batch_index, user_ids in enumerate([range(5_000), [7] * 3_000]):
        rows = [
            (seq, utc("2015-09-20"), user_id, seq)
            for seq, user_id in enumerate(user_ids)
        ]
        write_table(landing_dir / f"{batch_index}.parquet", rows, schemas.LIVE_EVENTS)
        query = table.start(every=None)
        query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (5_000, 1)
    written_df = KeyedTable(
        out.child("recent_items"), RECENT_ITEMS, ["user_id"]
    ).written_in(1)
    assert_rows(written_df, [(7, list(range(2_999, 2_988, -1)))])


def test_watermark_drops_only_requests_beyond_max_lateness(spark, out, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    requests_df = read_stream(spark, str(landing_dir), schemas.REQUEST_LOG)
    table = stream_request_rate(
        requests_df, out, slide="1 minute", max_lateness="1 hour"
    )
    for batch_index, minutes_late in enumerate([[0], [30, 300]]):
        times = [
            utc("2015-09-20 12:00") - timedelta(minutes=delay) for delay in minutes_late
        ]
        rows = [(0, time, "/recommendations", 1, 5, 0.1) for time in times]
        write_table(landing_dir / f"{batch_index}.parquet", rows, schemas.REQUEST_LOG)
        table.catch_up()
    assert table.read().count() == 2
