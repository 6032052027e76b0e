"""Live tables over the shop's raw event log."""

from functools import partial

from pyspark.sql import DataFrame

from cartlift.operators.behaviour import daily_funnel
from cartlift.operators.cleaning import clean_events, clean_properties
from cartlift.operators.features import enrich_events, build_item_catalogue
from cartlift.sources import schemas
from cartlift.sources.storage import TableStore
from cartlift.streaming.live_table import (
    LiveTable,
    create_checkpointed_writer,
    create_upsert_table,
)


def stream_transform_events(
    raw_events: DataFrame,
    raw_properties: DataFrame,
    category_tree: DataFrame,
    out: TableStore,
) -> LiveTable:
    """Clean and enrich events as they arrive, and append them exactly once to a Parquet table.

    The item catalogue is computed once, at call time; call this again to pick up newer properties.
    """
    name = "transformed_events"
    catalogue_df = build_item_catalogue(clean_properties(raw_properties), category_tree)
    enriched_df = enrich_events(clean_events(raw_events), catalogue_df)
    writer = (
        create_checkpointed_writer(enriched_df, out, name)
        .format("parquet")
        .option("path", out.path_of(name))
    )
    return LiveTable(
        out, name, writer, partial(out.read_parquet, name, schemas.ENRICHED_EVENTS)
    )


def stream_daily_funnel(raw_events: DataFrame, out: TableStore) -> LiveTable:
    """Aggregate views, add-to-carts, purchases and conversion per day.

    The state is one row per day, so no watermark is needed and any late event still counts.
    """
    return create_upsert_table(
        daily_funnel(clean_events(raw_events)), out, "daily_funnel", ["event_date"]
    )
