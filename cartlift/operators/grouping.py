"""Aggregation over high-cardinality keys with bounded partition sizes.

Spark sizes partitions by compressed bytes, which for narrow rows means many millions of rows per
task, and an aggregation task holds every key it sees. These helpers partition by row count instead.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from cartlift.session import get_task_slots

TASK_ROWS = 1_000_000


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count the rows and pick a partition count: 1 if enough, else a multiple of the task slots."""
    min_partitions = math.ceil(rows.count() / TASK_ROWS)
    slots = get_task_slots(rows.sparkSession)
    return slots * math.ceil(min_partitions / slots) if min_partitions > 1 else 1


def deal_by(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions, skipping the shuffle for one task."""
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def count_per_key(
    rows: DataFrame, key: str, tasks: int | None, **conditions: Column
) -> DataFrame:
    """Count the rows matching each named condition, returning one row per key.

    Counts are pre-aggregated per source partition to spread hot keys across tasks.
    Without ``tasks`` the input is read twice, so materialize it first.
    """
    tasks = tasks or estimate_num_partitions(rows)
    flags = rows.select(
        key, *(condition.alias(name) for name, condition in conditions.items())
    )
    counts = [count_if(name).alias(name) for name in conditions]
    if tasks == 1:
        return flags.groupBy(key).agg(*counts)
    flags = flags.withColumn("_source", spark_partition_id())
    partial_counts = (
        deal_by(flags, tasks, key, "_source").groupBy(key, "_source").agg(*counts)
    )
    totals = [F.sum(name).alias(name) for name in conditions]
    return deal_by(partial_counts.drop("_source"), tasks, key).groupBy(key).agg(*totals)
