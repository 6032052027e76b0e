"""Category tree operations on ``categoryid, parentid`` rows, where roots have a null parent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull

from cartlift.sources.storage import materialize


def category_child_counts(tree: DataFrame) -> DataFrame:
    """Count the direct ``children`` of each parent category."""
    edges = tree.filter(col("parentid").isNotNull())
    return edges.groupBy("parentid").agg(count("*").alias("children"))


def category_parent_counts(tree: DataFrame) -> DataFrame:
    """Count each category's ``parents``: 0 for a root, more than 1 only in a malformed tree."""
    return tree.groupBy("categoryid").agg(count("parentid").alias("parents"))


def category_roots(tree: DataFrame) -> DataFrame:
    """Resolve each category's ``root_id``; a root maps to itself.

    Categories whose path has a missing ancestor or a cycle are dropped. Pointer jumping replaces
    each ancestor with its own ancestor on every pass, so depth ``d`` takes about ``log2(d)`` joins.
    """
    paths = tree.select(
        "categoryid",
        coalesce("parentid", "categoryid").alias("ancestor"),
        isnull("parentid").alias("rooted"),
    )
    prev_resolved_count = None
    while True:
        second_hop = paths.toDF("via", "ancestor", "rooted")
        first_hop = paths.select("categoryid", col("ancestor").alias("via"))
        paths = materialize(first_hop.join(second_hop, "via").drop("via"))
        resolved_count, total_count = paths.agg(count_if("rooted"), count("*")).first()
        # If a pass resolves no new categories, all unresolved paths lead to cycles.
        if resolved_count in (total_count, prev_resolved_count):
            return paths.filter("rooted").select(
                "categoryid", col("ancestor").alias("root_id")
            )
        prev_resolved_count = resolved_count
