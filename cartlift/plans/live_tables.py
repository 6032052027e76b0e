"""Streaming jobs that ingest Parquet files from a landing directory."""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators.serving import StoredLists
from cartlift.plans.publishing import read_published
from cartlift.plans.serving import load_stored_lists
from cartlift.sources.schemas import LIVE_EVENTS, RAW_EVENTS, REQUEST_LOG
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore
from cartlift.streaming import events, monitoring, recommendations
from cartlift.streaming.live_table import read_stream

TableName = Literal[
    "recent_items",
    "blended_recs",
    "request_rate",
    "latency_metrics",
    "transformed_events",
    "daily_funnel",
]


def update_live_table(
    spark: SparkSession,
    table: TableName,
    landing_dir: str,
    output_dir: str,
    *,
    data_dir: str | None = None,
    lists_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Incrementally update a live table from the files that arrived since its last update.

    Set ``every`` to a trigger interval, such as "15 seconds", to keep the query running.
    ``transformed_events`` also requires the shop's stored tables in ``data_dir``, and
    ``blended_recs`` requires either those or the published lists in ``lists_dir``.
    """
    read_landing_stream = partial(
        read_stream, spark, landing_dir, files_per_batch=files_per_batch
    )
    output_store = TableStore(spark, output_dir)
    match table:
        case "recent_items":
            live_table = recommendations.stream_recent_items(
                read_landing_stream(LIVE_EVENTS), output_store
            )
        case "request_rate":
            live_table = monitoring.stream_request_rate(
                read_landing_stream(REQUEST_LOG), output_store
            )
        case "latency_metrics":
            live_table = monitoring.stream_latency_metrics(
                read_landing_stream(REQUEST_LOG), output_store
            )
        case "daily_funnel":
            live_table = events.stream_daily_funnel(
                read_landing_stream(RAW_EVENTS), output_store
            )
        case "blended_recs" if lists_dir:
            stored_lists = StoredLists.of_ranked(
                *read_published(TableStore(spark, lists_dir))
            )
            live_table = recommendations.stream_blended_recs(
                read_landing_stream(LIVE_EVENTS), stored_lists, output_store
            )
        case "blended_recs" if data_dir:
            stored_lists = load_stored_lists(spark, data_dir)
            live_table = recommendations.stream_blended_recs(
                read_landing_stream(LIVE_EVENTS), stored_lists, output_store
            )
        case "transformed_events" if data_dir:
            shop = ShopDataset(spark, data_dir)
            live_table = events.stream_transform_events(
                read_landing_stream(RAW_EVENTS),
                shop.properties(),
                shop.category_tree(),
                output_store,
            )
        case _:
            raise ValueError(f"{table!r} is no live table, or it needs a data_dir")
    if every is None:
        return live_table.catch_up()
    live_table.start(every).awaitTermination()
    return live_table.read()
