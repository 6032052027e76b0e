"""Helpers for reading a directory as a stream and running the query that maintains a table."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartlift.session import changed_settings, enable_skew_handling
from cartlift.sources.keyed_table import KeyedTable
from cartlift.sources.storage import TableStore

# Rows are partially aggregated per time window before the shuffle, so state stays small at any
# traffic volume. Use few partitions, since each state partition writes a file per micro-batch.
WINDOW_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
STREAM_METADATA_FILE = "_stream.json"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1_000
) -> DataFrame:
    """Read Parquet files arriving in a directory as a stream with an explicit schema."""
    enable_skew_handling(spark)
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that maintains it. Restarts resume from the checkpoint."""

    out: TableStore
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, every: str | None = "15 seconds") -> StreamingQuery:
        """Start the query. With ``every=None`` it processes all available data and then stops."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        self._match_checkpoint()
        # A query copies the session configuration when it starts.
        with changed_settings(self.out.spark, self.settings):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(every=None).awaitTermination()
        return self.read()

    def _match_checkpoint(self) -> None:
        """Tag a new table and its checkpoint with a shared ID; raise if it is missing or differs.

        A new checkpoint restarts batch IDs at 0, and the table would skip those batches as replays.
        """
        table = self.out.child(self.name)
        checkpoint = _get_checkpoint_dir(self.out, self.name)
        if set(table.names()) <= {STREAM_METADATA_FILE} and not checkpoint.exists(
            "offsets"
        ):
            stream_id = uuid.uuid4().hex
            checkpoint.write_note(STREAM_METADATA_FILE, stream_id)
            table.write_note(STREAM_METADATA_FILE, stream_id)
        stream_id = table.read_note(STREAM_METADATA_FILE)
        if stream_id is None or stream_id != checkpoint.read_note(STREAM_METADATA_FILE):
            raise ValueError(
                f"{table.path} does not belong to the checkpoint {checkpoint.path}; "
                "restore the missing one, or stream into a new folder"
            )


def create_checkpointed_writer(
    stream_df: DataFrame, out: TableStore, name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints next to table ``name``. Keep the two together."""
    return stream_df.writeStream.option(
        "checkpointLocation", _get_checkpoint_dir(out, name).path
    )


def create_upsert_table(
    aggregated_df: DataFrame,
    out: TableStore,
    name: str,
    keys: list[str],
    settings: Mapping[str, str] = WINDOW_STATE_SETTINGS,
) -> LiveTable:
    """Create a table for a streaming aggregation; each micro-batch upserts its changed groups."""
    table = KeyedTable(out.child(name), aggregated_df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Aggregation state only advances if the batch is evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        create_checkpointed_writer(aggregated_df, out, name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return LiveTable(out, name, writer, table.read, settings)


def _get_checkpoint_dir(out: TableStore, name: str) -> TableStore:
    return out.child(f"checkpoints/{name}")
