"""Live tables over item views: each user's recent items and blended recommendations.

Each user's latest events are held in keyed state, so a micro-batch touches only its own users,
however many are stored. Each micro-batch is reduced to the latest events before the shuffle, so
a hot key such as a bot never overloads a single task.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import ArrayType

from cartlift.functions.lists import collect_largest
from cartlift.operators.serving import RECENCY, RECENT_CAPACITY, StoredLists, list_rows
from cartlift.session import run_concurrently
from cartlift.sources.keyed_table import KeyedTable
from cartlift.sources.lookup_table import LookupTable
from cartlift.sources.schemas import BIGINT, schema
from cartlift.sources.storage import TableStore, ScratchDir, materialize
from cartlift.streaming.live_table import (
    LiveTable,
    create_checkpointed_writer,
    create_upsert_table,
)

RECENT_ITEMS = schema(user_id=BIGINT, items=ArrayType(BIGINT))
USER_LISTS = schema(user_id=BIGINT, blended=ArrayType(BIGINT))

# Use RocksDB because per-user state can outgrow the heap, and checkpoint only each batch's changes.
USER_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_recent_items(live_events: DataFrame, out: TableStore) -> LiveTable:
    """Maintain each user's most recent items. Late events are ordered by event time."""
    table = create_upsert_table(
        track_recent_items(live_events),
        out,
        "recent_items",
        ["user_id"],
        USER_STATE_SETTINGS,
    )
    return replace(table, read=lambda: list_rows(table.read(), "user_id", "items"))


def stream_blended_recs(
    live_events: DataFrame, stored_lists: StoredLists, out: TableStore
) -> LiveTable:
    """Maintain each active user's blended recommendations, replacing the list on each new event.

    The stored lists are bucketed by key once, at call time; call again after publishing new ones.
    """
    name = "blended_recs"
    recs_table = KeyedTable(out.child(name), USER_LISTS, ["user_id"])
    personal_lookup, popular_df, neighbour_lookup = run_concurrently(
        out.spark,
        partial(LookupTable.build, stored_lists.personal, "user_id"),
        partial(materialize, stored_lists.popular),
        partial(LookupTable.build, stored_lists.closest, "item_id"),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(out.spark) as scratch:
            changes_df = scratch.materialize(batch_df)
            users_df = changes_df.select("user_id")
            seed_items_df = list_rows(changes_df, "user_id", "items")
            candidate_dfs = (
                personal_lookup.rows_of(users_df),
                popular_df,
                neighbour_lookup.rows_of(seed_items_df),
            )
            recs_table.upsert(
                StoredLists(*candidate_dfs, stored_lists.length).answer(
                    users_df, seed_items_df
                ),
                batch_id,
            )

    writer = (
        create_checkpointed_writer(track_recent_items(live_events), out, name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )

    def read_recs() -> DataFrame:
        return list_rows(recs_table.read(), "user_id", "blended")

    return LiveTable(out, name, writer, read_recs, USER_STATE_SETTINGS)


def track_recent_items(live_events: DataFrame) -> DataFrame:
    """Aggregate the stream into each user's most recent ``items``, latest first."""
    latest_events = collect_largest(struct(*RECENCY), RECENT_CAPACITY)
    return live_events.groupBy("user_id").agg(latest_events["item_id"].alias("items"))
