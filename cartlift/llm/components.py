"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
)

from cartlift.operators.joins import join_skewed
from cartlift.sources.storage import ScratchDir


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label the nodes of the (``doc_id``, ``other``) edge list with their component's minimum id
    as ``component_id``. The minimum node of each component is omitted from the result.

    The iteration count is logarithmic in component size. Neighbours are only aggregated to their
    minimum, so a node with millions of them does not overload any task.
    """
    max_id = greatest("doc_id", "other")
    min_id = least("doc_id", "other")
    edges = scratch.materialize(_edges(pairs, (max_id, min_id)).distinct())
    while not _is_star_forest(edges):
        edges = scratch.materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _edges(df: DataFrame, *pairs: tuple[Column, Column]) -> DataFrame:
    """Explode column pairs into (``node``, ``neighbour``) edges, dropping self-loops."""
    edges = [
        struct(node.alias("node"), neighbour.alias("neighbour"))
        for node, neighbour in pairs
    ]
    return df.select(inline(array(*edges))).filter(col("node") != col("neighbour"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = join_skewed(edges, min_neighbours, "neighbour", "left")
    return joined.select(
        "node", coalesce("lowest", "neighbour").alias("neighbour")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(edges, _min_neighbours(edges), "node")
    min_id = col("lowest")
    return _edges(joined, (col("node"), min_id), (col("neighbour"), min_id)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    nodes = edges.select(
        posexplode(array("neighbour", "node")).alias("is_upper", "end")
    )
    degrees = nodes.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("n")
    )
    return degrees.filter((col("is_upper") == 1) & (col("n") > 1)).isEmpty()
