"""Tests for nearest-neighbour search against a brute-force pairwise comparison."""

import math
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from cartlift.plans import catalogue
from cartlift.sources import schemas
from cartlift.sources.shop import ShopDataset
from tests.support import assert_rows, rows_of


def pairwise_cosine_similarities(vectors: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[item] for item in ids], np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = matrix / np.where(norms > 0, norms, 1)[:, None]
    return ids, np.round(unit_vectors @ unit_vectors.T, 6)


def brute_force_neighbours(vectors: dict, k: int = 5) -> list[tuple]:
    ids, similarities = pairwise_cosine_similarities(vectors)
    rows = []
    for i, scores in enumerate(similarities):
        top_k = [j for j in np.lexsort((ids, -scores))[: k + 1] if j != i][:k]
        rows += [
            (ids[i], ids[j], float(scores[j]), rank) for rank, j in enumerate(top_k, 1)
        ]
    return rows


def load_vectors(spark, data_dir) -> dict:
    def is_valid_vector(values):
        all_finite = all(value is not None and math.isfinite(value) for value in values)
        return len(values) == 50 and all_finite and any(values)

    rows = ShopDataset(spark, data_dir).table("item_vectors").collect()
    return {item: values for item, values in rows if is_valid_vector(values)}


def make_vectors_df(spark, vectors: dict):
    rows = [
        (item, [float(value) for value in values]) for item, values in vectors.items()
    ]
    return spark.createDataFrame(rows, schemas.ITEM_VECTORS)


def make_clustered_vectors(
    n_items: int, n_clusters: int, n_dims: int, noise: float
) -> dict:
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(n_clusters, n_dims))[
        rng.integers(n_clusters, size=n_items)
    ]
    return dict(enumerate(centres + noise * rng.normal(size=(n_items, n_dims))))


def assert_high_recall(actual: list[tuple], vectors: dict) -> None:
    ids, similarities = pairwise_cosine_similarities(vectors)
    index = {item: i for i, item in enumerate(ids)}
    top5_cutoff = {
        item: score
        for item, _, score, rank in brute_force_neighbours(vectors)
        if rank == 5
    }
    assert len({row[:2] for row in actual}) == len(actual) == 5 * len(vectors)
    assert all(
        a != b and score == similarities[index[a], index[b]]
        for a, b, score, _ in actual
    )
    assert (
        np.mean([score >= top5_cutoff[item] - 1e-6 for item, _, score, _ in actual])
        >= 0.93
    )


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_exact_search(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    expected = brute_force_neighbours(load_vectors(spark, data_dir))
    assert_rows(catalogue.item_neighbours(spark, data_dir), expected)


@pytest.mark.parametrize("shop", ["awkward_shop", "medium_shop"])
def test_approximate_search(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    actual = rows_of(catalogue.item_neighbours_approx(spark, data_dir))
    assert_high_recall(actual, load_vectors(spark, data_dir))
