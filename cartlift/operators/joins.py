"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, broadcast, lit

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, numeric, materialized table if it is within the row limit.

    Broadcasting avoids shuffling the other side of the join. Larger tables use a shuffle join.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_skewed(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    Spark broadcasts a small dimension table and otherwise splits hot keys across tasks. However,
    it cannot split a join that reuses an upstream aggregation's partitioning, and a downstream
    top-k on that partitioning would put the hot key back in one task. Joining on the bitwise
    complement of the integer keys gives the same matches with a partitioning no other step shares.
    """
    key_aliases = {key: f"_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = [
        bitwise_not(key) == bitwise_not(alias) for key, alias in key_aliases.items()
    ]
    return facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(
    facts: DataFrame, other: DataFrame, key: str, by_hash: bool = False
) -> DataFrame:
    """Return the rows of ``facts`` whose key appears in ``other``. Both sides may be skewed.

    ``by_hash`` requests a shuffle hash join: each task holds only its partition of the keys and
    streams the facts instead of sorting them. This suits facts with many rows per key.
    """
    keys = other.select(key).distinct()
    return join_skewed(
        facts, keys.hint("shuffle_hash") if by_hash else keys, key, "left_semi"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
