"""Test the permutation index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from cartlift.llm import jobs, permutation_index
from cartlift.llm.corpus import read_table
from cartlift.llm.permutation_index import (
    SearchParams,
    InvertedFile,
    build_index,
    measure_recall,
    search,
    tune_search_params,
)

SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarities(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors @ unit_vectors.T
    np.fill_diagonal(scores, -np.inf)
    return scores


def recall_at_k(results, scores, queries, k=5):
    ground_truth = {
        (query, row) for query in queries for row in np.argsort(-scores[query])[:k]
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rows = (rng.permutation(12)[:5].tolist() for _ in range(30))

    def get_rank(permutation, pivot):
        return permutation.index(pivot) if pivot in permutation else 5

    expected = [
        sum(abs(get_rank(query, p) - get_rank(row, p)) for p in range(12))
        for row in rows
    ]
    assert (
        InvertedFile(np.array(rows), 12).footrule(np.array(query)).tolist() == expected
    )


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop"])
def test_job_reaches_90_percent_recall_with_exact_scores(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    scores = cosine_similarities(np.array([row.embedding for row in rows]))
    queries = range(0, len(rows), 50)
    results = sorted(jobs.nearest_embeddings(spark, data_dir).collect())
    assert [row[:2] for row in results] == [
        (query, n + 1) for query in queries for n in range(5)
    ]
    assert all(
        abs(row.score - scores[row.query_id, row.vec_id]) < 1e-14 for row in results
    )
    assert recall_at_k(results, scores, queries) >= 0.9


def test_skewed_clusters_have_bounded_shards_and_need_few_probes(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "QUERIES_PER_TASK", 50)
    rng = np.random.default_rng(0)
    clusters = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(40, size=3000))
    points = rng.normal(size=(40, 16))[clusters] + 0.2 * rng.normal(size=(3000, 16))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = build_index(vectors, 256, 16, shard_rows=100)
    queries = vectors.filter("vec_id % 5 = 0")
    shard_sizes = [
        count for _, count in index.entries.groupBy("shard").count().collect()
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 150

    search_params = tune_search_params(index, queries, 5, sample=100)
    results = search(index, queries, 5, search_params)
    recall = recall_at_k(
        results.collect(), cosine_similarities(points), range(0, 3000, 5)
    )
    assert search_params.probes < 64 and recall >= 0.9
    assert measure_recall(index, queries, results) == pytest.approx(recall)


def test_splits_duplicate_vectors_across_shards_and_breaks_ties_by_lowest_id(spark):
    rows = [(n, [0.1, 0.7, 0.3]) for n in range(900)] + [(900, [1.0, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    index = build_index(vectors, shard_rows=100)
    assert (
        max(count for _, count in index.entries.groupBy("shard").count().collect())
        < 150
    )
    results = search(
        index, vectors.filter("vec_id = 2"), 4, SearchParams(probes=1, radius=0)
    )
    assert [row.vec_id for row in sorted(results.collect())] == [0, 1, 3, 4]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        *[(2, [3.0, 4.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = spark.createDataFrame([*rows, *enumerate(invalid, 10)], SCHEMA)
    vectors = vectors.selectExpr("*", "0 as shard", "0 as permutation", "0 as score")
    results = search(
        build_index(vectors), vectors.filter("vec_id not in (1, 2)")
    ).collect()
    assert sorted(map(tuple, results)) == [(0, 1, 2, 0.6), (0, 2, 1, -1.0)]


def test_empty_or_single_vector_index_returns_no_neighbours(spark):
    single_vector_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        search(build_index(single_vector_df.limit(0)), single_vector_df).collect() == []
    )
    assert search(build_index(single_vector_df), single_vector_df).collect() == []
