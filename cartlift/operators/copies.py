"""Collapse duplicate rows into counts, and expand counts back into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from cartlift.session import get_shuffle_partitions
from cartlift.sources.storage import materialize

COPIES_PER_CHUNK = 10_000


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``. Nulls compare as equal."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def repeat_rows(df: DataFrame, repeat_count: Column) -> DataFrame:
    """Repeat each row ``repeat_count`` times, dropping rows with a count below 1.

    Rows are expanded within their partition. Only counts above ``COPIES_PER_CHUNK`` are split into
    chunks and repartitioned, so that no single task has to produce all copies of such a row.
    """
    remaining = col("_left")
    chunks = materialize(df.withColumn("_left", repeat_count).filter(remaining > 0))
    is_skewed = remaining > COPIES_PER_CHUNK
    chunk_starts = sequence(remaining, lit(1), lit(-COPIES_PER_CHUNK))
    skewed_chunks = chunks.filter(is_skewed).withColumn("_left", explode(chunk_starts))
    if chunk_count := skewed_chunks.count():
        # Chunks are tiny until exploded, so Spark would otherwise leave them in a single task.
        num_partitions = min(chunk_count, get_shuffle_partitions(df.sparkSession))
        chunks = chunks.filter(~is_skewed).union(
            skewed_chunks.repartition(num_partitions)
        )
    copy_indices = sequence(lit(1), least(remaining, lit(COPIES_PER_CHUNK)))
    return chunks.withColumn("_copy", explode(copy_indices)).select(df.columns)
