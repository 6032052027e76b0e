"""Point-in-time lookups that avoid range joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    struct,
)

from cartlift.operators.joins import join_skewed, union_all


def as_of_join(
    df: DataFrame, facts: DataFrame, keys: list[str], time: str, name: str, period: int
) -> DataFrame:
    """Add column ``name`` from the latest fact with matching keys and a strictly earlier time.

    Keys and times are integers. Ties on time resolve to the greatest value, and rows with no
    earlier fact get null. Each key is sorted in time buckets of length ``period``, and only each
    bucket's last fact is carried forward, so a hot key is spread across many tasks.
    """
    fact_structs = facts.select(*keys, time, struct(time, name).alias("_fact"))
    timeline = union_all([df, fact_structs]).withColumn(
        "_period", floor(col(time) / period)
    )
    bucket_keys = [*keys, "_period"]

    def prior_fact(order_col: str, partition_cols: list[str]) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("_fact").over(window.rangeBetween(Window.unboundedPreceding, -1))

    latest_per_bucket = timeline.groupBy(bucket_keys).agg(F.max("_fact").alias("_fact"))
    carryover = latest_per_bucket.select(
        *bucket_keys, prior_fact("_period", keys).alias("_carried")
    )
    filled = timeline.withColumn("_recent", prior_fact(time, bucket_keys)).filter(
        isnull("_fact")
    )
    value = coalesce("_recent", "_carried")[name]
    return join_skewed(filled, carryover, bucket_keys).select(
        *df.columns, value.alias(name)
    )


def interval_min_max(times: DataFrame, intervals: DataFrame, longest: int) -> DataFrame:
    """Return the min (``low``) and max (``high``) interval value at each distinct ``time``.

    Each interval has a ``value`` over ``[start, end)`` and a length of at most ``longest``. It is
    covered by a few aligned blocks with power-of-two lengths, as in a segment tree. A time falls
    in one block per level, so times and intervals can be matched with an equi-join on the block.
    """
    level = col("level")

    def block_index(time: Column) -> Column:
        return call_function("shiftright", time, level)

    def explode_levels(length: Column) -> Column:
        return explode(sequence(lit(0), F.length(F.bin(length)) - 1))

    first_block = block_index(col("start") - 1) + 1
    last_block = block_index(col("end")) - 1
    blocks = (
        intervals.filter(col("end") > col("start"))
        .withColumn("level", explode_levels(col("end") - col("start")))
        .filter(first_block <= last_block)
        .select(level, "value", explode(array(first_block, last_block)).alias("block"))
        .groupBy(level, "block")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    probes = times.withColumn("level", explode_levels(lit(longest)))
    joined = probes.withColumn("block", block_index(col("time"))).join(
        blocks, ["level", "block"]
    )
    return joined.groupBy("time").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
