"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. Similar vectors rank the pivots
similarly, so Spearman's footrule distance between the lists selects candidates for exact reranking.

The index is sharded by nearest pivot. A query probes the shards of its nearest pivots and, in each
shard, reads only the posting lists of the pivots in its permutation.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from cartlift.functions.numbers import is_finite
from cartlift.llm import arrays
from cartlift.llm.corpus import deduplicate_by_key, configure_session, expand_struct
from cartlift.operators.ordering import top_k_per_group
from cartlift.sources.storage import materialize

QUERIES_PER_TASK = 8192
# Rerank at least this many times ``k`` rows per shard, regardless of their footrule distance.
MIN_RERANKED = 4
PAIRS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded index whose ``entries`` hold ``vec_id``, ``embedding``, ``permutation``, ``shard``.

    Vectors nearest to pivot ``p`` are stored in shards ``pivot_shards[p, 0]`` through
    ``pivot_shards[p, 1]``, so a hot pivot spans many shards and pivots with few vectors share one.
    """

    pivots: np.ndarray
    length: int
    pivot_shards: np.ndarray
    entries: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """Search settings. A query searches the shards of its ``probes`` nearest pivots and reranks
    every row within footrule distance ``radius``, with no cap on the number of candidates.
    """

    probes: int
    radius: int


def build_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    length: int = 64,
    shard_rows: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index every valid ``embedding`` by its ``length`` nearest pivots.

    The pivots are a deterministic random sample of at most ``max_pivots`` vectors. A vector is
    dropped if it is null or zero, contains a null or non-finite value, does not have the most
    common dimension, or has no ``vec_id``. Rows are deduplicated by id, keeping the greatest vector.
    """
    configure_session(vectors.sparkSession)
    valid_vectors = _filter_valid_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        size("embedding").alias("dimension")
    ).count()
    most_common = dimension_counts.orderBy(desc("count"), "dimension").first()
    dimension = most_common.dimension if most_common else 1
    valid_vectors = valid_vectors.filter(size("embedding") == dimension)

    _, sample = _sample_vectors(valid_vectors, max_pivots, seed, dimension)
    pivots = np.unique(sample / np.linalg.norm(sample, axis=1, keepdims=True), axis=0)
    length = min(length, len(pivots))

    def compute_permutations(embeddings: pa.Array) -> dict:
        return {
            "permutation": _matrix_to_list_array(
                _rank_pivots(_to_scaled_matrix(embeddings), pivots)[:, :length]
            )
        }

    permutation_udf = arrays.make_arrow_udf(
        compute_permutations, "permutation array<int>"
    )
    entries = materialize(expand_struct(valid_vectors, permutation_udf("embedding")))

    nearest_pivot = col("permutation")[0]
    counts = np.zeros(len(pivots), np.int64)
    for pivot, count in entries.groupBy(nearest_pivot).count().collect():
        counts[pivot] = count
    offsets = arrays.sizes_to_offsets(counts)
    balanced_shard_rows = max(
        1, int(np.ceil(offsets[-1] / max(1, np.ceil(offsets[-1] / shard_rows))))
    )
    position = lit(offsets)[nearest_pivot] + pmod(
        xxhash64("vec_id"), lit(counts)[nearest_pivot]
    )
    sharded = entries.withColumn("shard", floor(position / balanced_shard_rows))
    pivot_shards = (
        np.column_stack([offsets[:-1], offsets[1:] - 1]) // balanced_shard_rows
    )
    return PermutationIndex(pivots, length, pivot_shards, sharded)


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.98,
    sample: int = 256,
) -> SearchParams:
    """Choose search parameters that reach ``target_recall`` on ``sample`` random queries.

    The ground truth comes from a brute-force scan. One third of the allowed misses is budgeted for
    shards that are not probed, and the rest for rows that are not reranked.
    """
    ids, vectors = _sample_vectors(
        _filter_valid_queries(index, queries), sample, 1, index.pivots.shape[1]
    )
    ground_truth = _exact_neighbours(index, ids, vectors, k).collect()
    if not ground_truth:
        return SearchParams(len(index.pivots), index.length * (index.length + 1))
    rankings = dict(zip(ids.tolist(), _rank_pivots(vectors, index.pivots), strict=True))
    probes, radii = [], []
    for row in ground_truth:
        ranking = rankings[row.query_id]
        probes.append(1 + np.flatnonzero(ranking == row.permutation[0])[0])
        neighbour_index = InvertedFile(np.array([row.permutation]), len(ranking))
        radii.append(neighbour_index.footrule(ranking[: index.length])[0])
    miss_budget = (1 - target_recall) / 3
    return SearchParams(
        int(np.quantile(probes, 1 - miss_budget, method="higher")),
        int(np.quantile(radii, 1 - 2 * miss_budget, method="higher")),
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    params: SearchParams | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding``, validated as in ``build_index``. A query never
    matches the row with its own id. The score is the exact cosine similarity in double precision,
    with ties broken by the smaller id. ``params`` defaults to the result of ``tune_search_params``.
    """
    params = params or tune_search_params(index, queries, k)
    pivots = index.pivots
    length = index.length
    pivot_shards = index.pivot_shards

    def route_queries(embeddings: pa.Array) -> dict:
        rankings = _rank_pivots(_to_scaled_matrix(embeddings), pivots)
        shard_ranges = pivot_shards[rankings[:, : params.probes]].transpose(0, 2, 1)
        shards = [
            np.unique(arrays.concat_ranges(first, last - first + 1))
            for first, last in shard_ranges
        ]
        return {
            "permutation": _matrix_to_list_array(rankings[:, :length]),
            "shards": shards,
        }

    def search_shard(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, shard, len(pivots), k, params.radius)

    route_udf = arrays.make_arrow_udf(
        route_queries, "permutation array<int>, shards array<long>"
    )
    routed = materialize(
        expand_struct(_filter_valid_queries(index, queries), route_udf("embedding"))
    )
    shard_queries = routed.withColumn("shard", explode("shards")).drop("shards")
    counts = shard_queries.groupBy("shard").agg(
        ceil(F.count("*") / QUERIES_PER_TASK).alias("tasks")
    )
    task_counts = materialize(counts)

    def group_by_salted_shard(rows: DataFrame, salt: Column) -> GroupedData:
        # Both sides derive from ``task_counts``; re-alias the columns to avoid ambiguous references.
        aliased_cols = [col(name).alias(name) for name in rows.columns]
        return (
            rows.join(task_counts, "shard")
            .select(*aliased_cols, salt.alias("task"))
            .groupBy("shard", "task")
        )

    query_groups = group_by_salted_shard(
        shard_queries, pmod(xxhash64("vec_id"), "tasks")
    )
    entry_groups = group_by_salted_shard(
        index.entries, explode(sequence(lit(0), col("tasks") - 1))
    )
    results = _top_k_neighbours(
        query_groups.cogroup(entry_groups).applyInArrow(search_shard, PAIRS_SCHEMA), k
    )
    return results.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: PermutationIndex,
    queries: DataFrame,
    results: DataFrame,
    k: int = 5,
    sample: int = 1000,
) -> float:
    """Estimate recall@k of ``results`` on ``sample`` random queries, drawn independently of the
    tuning sample. Return 1 if there are no true neighbours."""
    ids, vectors = _sample_vectors(
        _filter_valid_queries(index, queries), sample, 2, index.pivots.shape[1]
    )
    ground_truth = _exact_neighbours(index, ids, vectors, k).select(
        "query_id", "vec_id"
    )
    joined = ground_truth.join(results, ["query_id", "vec_id"], "left")
    recall = joined.agg(avg(col("rank").isNotNull().cast("int"))).first()[0]
    return 1.0 if recall is None else recall


class InvertedFile:
    """Inverted index from each pivot to its postings: (row, position in that row's permutation)."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._count, self._length = permutations.shape
        by_pivot = np.argsort(permutations.ravel(), kind="stable")
        self._rows, self._positions = np.divmod(by_pivot, self._length)
        self._sizes = np.bincount(permutations.ravel(), minlength=n_pivots)
        self._starts = arrays.sizes_to_offsets(self._sizes)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance: the sum of absolute differences in pivot rank.

        A pivot missing from a permutation is ranked just past its end. Subtracting from the
        distance between two disjoint lists means only the postings of shared pivots are read.
        """
        sizes = self._sizes[permutation]
        length = self._length
        postings = arrays.concat_ranges(self._starts[permutation], sizes)
        max_positions = np.maximum(
            self._positions[postings], np.repeat(np.arange(length), sizes)
        )
        weighted_overlap = np.bincount(
            self._rows[postings], length - max_positions, self._count
        )
        return length * (length + 1) - 2 * weighted_overlap


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, n_pivots: int, k: int, radius: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_batch) and len(shard):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(shard["embedding"])
        norms = np.linalg.norm(vectors, axis=1)
        inverted_file = InvertedFile(_rows(shard["permutation"]), n_pivots)
        min_candidates = min(MIN_RERANKED * k, len(ids) - 1)
        query_ids = query_batch["vec_id"].to_numpy()
        permutations = _rows(query_batch["permutation"])
        for query_id, query, permutation in zip(
            query_ids, _to_scaled_matrix(query_batch["embedding"]), permutations
        ):
            distances = inverted_file.footrule(permutation)
            effective_radius = max(
                radius, np.partition(distances, min_candidates)[min_candidates]
            )
            candidates = np.flatnonzero(
                (distances <= effective_radius) & (ids != query_id)
            )
            # Sum row by row so that identical vectors get exactly the same score.
            scores = (vectors[candidates] * query).sum(1) / (
                norms[candidates] * np.linalg.norm(query)
            )
            top_idx = np.lexsort([ids[candidates], -scores])[:k]
            results.append(
                (
                    np.full(len(top_idx), query_id),
                    ids[candidates[top_idx]],
                    scores[top_idx],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score"])


def _exact_neighbours(
    index: PermutationIndex, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> DataFrame:
    """Find the exact neighbours of a few queries, with their permutations, in one full scan."""
    unit_queries = queries / np.linalg.norm(queries, axis=1, keepdims=True)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            vectors = _to_scaled_matrix(batch["embedding"])
            scores = (unit_queries @ vectors.T / np.linalg.norm(vectors, axis=1)).round(
                14
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            rows = batch.select(["vec_id", "permutation"]).take(top_idx.ravel())
            rows = rows.add_column(
                0, "query_id", pa.array(np.repeat(query_ids, top_idx.shape[1]))
            )
            yield rows.add_column(
                2, "score", pa.array(np.take_along_axis(scores, top_idx, 1).ravel())
            )

    entries = index.entries.select("vec_id", "embedding", "permutation")
    pairs = entries.mapInArrow(scan, f"{PAIRS_SCHEMA}, permutation array<int>")
    return _top_k_neighbours(pairs.filter(col("query_id") != col("vec_id")), k)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs, "query_id", [desc("score"), "vec_id"], k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = forall("embedding", lambda x: x.isNotNull() & is_finite(x))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        all_finite & is_nonzero
    )


def _filter_valid_queries(index: PermutationIndex, queries: DataFrame) -> DataFrame:
    matches_dimension = size("embedding") == index.pivots.shape[1]
    return _filter_valid_vectors(queries).filter(
        matches_dimension & lit(len(index.pivots) > 0)
    )


def _sample_vectors(
    vectors: DataFrame, count: int, seed: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors of a deterministic random sample."""
    sampled = vectors.orderBy(xxhash64(lit(seed), "vec_id")).limit(count).toArrow()
    matrix = (
        _to_scaled_matrix(sampled["embedding"])
        if len(sampled)
        else np.empty((0, dimension))
    )
    return sampled["vec_id"].to_numpy(), matrix


def _rank_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return all pivot indices for each vector, ordered from nearest to farthest."""
    blocks = np.array_split(vectors, 1 + len(vectors) * len(pivots) // 2**20)
    return np.concatenate(
        [np.argsort(-block @ pivots.T).astype(np.int32) for block in blocks]
    )


def _rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    return arrays.list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row exactly by a power of two to avoid overflow."""
    vectors = _rows(embeddings).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
