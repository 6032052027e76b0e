"""A materialized table, hash-partitioned by key for frequent small lookups."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from cartlift.sources.storage import materialize

ROWS_PER_BUCKET = 100_000


@dataclass(frozen=True)
class LookupTable:
    """A table hash-partitioned on ``key`` into buckets of about ``ROWS_PER_BUCKET`` rows."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def build(cls, rows: DataFrame, key: str) -> Self:
        materialized_df = materialize(rows)
        num_buckets = max(1, math.ceil(materialized_df.count() / ROWS_PER_BUCKET))
        if num_buckets > 1:
            bucketed_df = materialized_df.withColumn(
                "bucket", pmod(xxhash64(key), num_buckets)
            )
            materialized_df = materialize(
                bucketed_df.repartition("bucket"), partition_by="bucket"
            )
        return cls(materialized_df, key, num_buckets)

    def rows_of(self, query_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``query_df``, reading only the matching partitions."""
        df = self.rows
        keys_df = query_df.select(self.key).distinct()
        if self.buckets > 1:
            bucket_rows = (
                keys_df.select(pmod(xxhash64(self.key), self.buckets))
                .distinct()
                .collect()
            )
            df = df.filter(col("bucket").isin([row[0] for row in bucket_rows])).drop(
                "bucket"
            )
        return df.join(keys_df, self.key, "left_semi")
