"""Skew-tolerant ranking and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from cartlift.functions.numbers import checked_cast_to_int
from cartlift.session import get_shuffle_partitions
from cartlift.sources.storage import materialize

SortOrder = Sequence[Column | str]

MAX_HOT_GROUPS = 10_000
MIN_HOT_GROUP_ROWS = 1_000
MIN_SLICE_ROWS = 10_000


def top_k(rows: DataFrame, order: SortOrder, k: int, name: str = "rank") -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. The window runs over only those ``k`` rows."""
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn(name, row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    rows: DataFrame, key: str, order: SortOrder, k: int, name: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies a small limit before the shuffle, so each task sends only ``k`` rows of a hot
    group. Above the window group limit threshold, hot groups are range-partitioned instead.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k <= int(threshold):
        window = Window.partitionBy(key).orderBy(*order)
        return rows.withColumn(name, row_number().over(window)).filter(col(name) <= k)
    ranked = add_running_total(rows, key, order, name).filter(col(name) <= k)
    return ranked.withColumn(name, col(name).cast("int"))


def add_row_number(
    rows: DataFrame, key: str, order: SortOrder, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number per group without shuffling a hot group into a single task."""
    return add_running_total(rows, key, order, name).withColumn(
        name, checked_cast_to_int(col(name))
    )


def add_running_total(
    rows: DataFrame, key: str, order: SortOrder, name: str, weight: Column | int = 1
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    Regular groups take one shuffle and a window; hot groups use ``add_range_partitioned_total``.
    The input is read more than once, so materialize it first. The key must not be null.
    """
    hot_keys = find_hot_keys(rows, key)
    running_total = F.sum(lit(weight)).over(_cumulative_window([key], order))
    if not hot_keys:
        return rows.withColumn(name, running_total)
    is_hot = col(key).isin(hot_keys)
    hot_rows = add_range_partitioned_total(
        rows.filter(is_hot), key, order, name, weight
    )
    return rows.filter(~is_hot).withColumn(name, running_total).unionByName(hot_rows)


def add_range_partitioned_total(
    rows: DataFrame, key: str, order: SortOrder, name: str, weight: Column | int = 1
) -> DataFrame:
    """Add a running total to materialized rows in at most ``MAX_HOT_GROUPS`` groups of any size.

    Rows are range-partitioned evenly, so a large group spans many partitions. The total is
    computed within each partition, then offset by the group's sum over the preceding partitions.
    """
    # Size partitions by row count. Spark uses bytes, and duplicates compress to almost nothing.
    num_partitions = min(
        1 + rows.count() // MIN_SLICE_ROWS, get_shuffle_partitions(rows.sparkSession)
    )
    # The source partition breaks ties, so even long runs of duplicates are split. Range bounds are
    # resampled on each execution; materializing keeps them consistent for both reads below.
    partitioned = materialize(
        rows.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_partitions, key, *order, "_source")
        .select(*rows.columns, spark_partition_id().alias("_slice"))
    )
    weight_sum = F.sum(lit(weight))
    # At most one row per group plus one per partition, so it is safe to broadcast.
    totals = partitioned.groupBy(key, "_slice").agg(weight_sum.alias("_total"))
    preceding_total = F.sum("_total").over(_cumulative_window([key], ["_slice"])) - col(
        "_total"
    )
    offsets = broadcast(totals.select(key, "_slice", preceding_total.alias("_offset")))

    with_offsets = partitioned.repartitionById(num_partitions, "_slice").join(
        offsets, [key, "_slice"]
    )
    running_total = col("_offset") + weight_sum.over(
        _cumulative_window([key, "_slice"], order)
    )
    return with_offsets.select(*rows.columns, running_total.alias(name))


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the keys that each have enough rows to fill half a shuffle partition.

    Each exceeds a fixed fraction of all rows, so there are fewer than ``MAX_HOT_GROUPS``.
    """
    key_counts = rows.groupBy(key).count()
    max_hot_keys = min(2 * get_shuffle_partitions(rows.sparkSession), MAX_HOT_GROUPS)
    threshold = key_counts.agg(F.sum("count")).scalar() / max_hot_keys
    hot_keys = key_counts.filter(
        col("count") > greatest(threshold, lit(MIN_HOT_GROUP_ROWS))
    )
    return [row[key] for row in hot_keys.collect()]


def most_frequent(rows: DataFrame, column: str) -> Column:
    """Return the column's mode as a scalar subquery, breaking ties by the lowest value."""
    counts = rows.groupBy(column).count()
    return counts.orderBy(desc("count"), column).limit(1).select(column).scalar()


def _cumulative_window(keys: list[str], order: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
