"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from cartlift.llm import jaccard_join, jobs, shingle_sets
from cartlift.llm.components import connected_components
from cartlift.llm.corpus import read_table
from cartlift.llm.jaccard_join import drop_near_duplicates, jaccard_components
from cartlift.llm.sql import NEAR_DUPLICATE_GROUPS
from cartlift.sources.storage import ScratchDir
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, split_words
from tests.support import assert_same_rows, run_sql


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_jaccard_join(docs, width, threshold):
    shingles = {}
    for doc_id, text in docs:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {hash(tuple(words[n : n + width])) for n in starts}
    edges = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    components = reference_connected_components(shingles, edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return sorted((n, len(shingles[n]), components[n], degrees[n]) for n in shingles)


def make_near_duplicates(seed, num_words, num_copies, max_edits):
    """Yield synthetic near-duplicates with random word substitutions, deletions and insertions."""
    rng = random.Random(seed)
    for _ in range(num_copies):
        words = prose(seed, num_words).split()
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(words))
            inserted = rng.choices("pqrstuvw", k=rng.randint(0, 1))
            words[position : position + rng.randint(0, 1)] = inserted
        yield " ".join(words)


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the thresholds so a few hundred documents produce hot shingles and many blocks."""
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    monkeypatch.setattr(shingle_sets, "MIN_HOT_HOLDERS", 50)
    monkeypatch.setattr(shingle_sets, "SHINGLES_PER_BUCKET", 1000)


@pytest.mark.parametrize(
    ("width", "threshold", "count_links"),
    [(4, 0.85, True), (5, 0.8, False), (1, 0.5, True), (2, 0.7, False), (3, 1.0, True)],
)
def test_join_matches_brute_force(spark, small_blocks, width, threshold, count_links):
    rng = random.Random(width)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        "a b",
        "a b c",
        "a  B\nc",
        "a b c d",
    ]
    texts += [*make_near_duplicates(1, 90, 150, 4), *make_near_duplicates(2, 30, 30, 2)]
    texts += [
        text
        for seed in range(3, 20)
        for text in make_near_duplicates(seed, 10 * seed, 3, 3)
    ]
    texts += [f"{prose(30, 60)} {prose(seed, seed)}" for seed in range(1, 30)]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(80)]
    rows = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    actual = sorted(
        map(tuple, jaccard_components(docs, width, threshold, count_links).collect())
    )
    assert actual == [
        row[: 3 + count_links] for row in reference_jaccard_join(rows, width, threshold)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(23)]
    prefix = prose(0, 100_000)
    texts = [" ".join(words), " ".join(words[:20]), " ".join(words[4:])]
    texts += [prefix, f"{prefix} {prose(1, 10_000)}", f"{prefix} {prose(2, 30_000)}"]
    actual = sorted(jaccard_components(documents(spark, texts), 4, 0.85).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3, 3, 5]


def test_prefix_extends_only_over_rare_tokens(spark):
    def make_tokens(num_rare):
        return [
            ((4 if n < num_rare else 60) << shingle_sets.FREQUENCY_SHIFT) + n
            for n in range(1000)
        ]

    rows = [(1000, make_tokens(num_rare)) for num_rare in (201, 203, 1000)]
    shingles_df = spark.createDataFrame(rows, "n_shingles long, tokens array<long>")
    actual = shingles_df.select(
        jaccard_join._choose_prefix_matches(Fraction(4, 5))
    ).collect()
    assert [row[0] for row in actual] == [1, 3, jaccard_join.MAX_PREFIX_MATCHES]


@pytest.fixture
def visit_counts(monkeypatch):
    counts, original_verify = [], jaccard_join._verify

    def count_and_verify(docs, visits, *args, **kwargs):
        counts.append(visits.count())
        return original_verify(docs, visits, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    return counts


def test_verification_scales_linearly_with_component_size(
    spark, small_blocks, visit_counts
):
    docs = documents(spark, [f"{n % 40} {prose(0, 100)} {n // 40}" for n in range(800)])
    assert [row.doc_id for row in drop_near_duplicates(docs).collect()] == [0]
    assert 800 <= sum(visit_counts) <= 2 * 800


def test_counts_templated_page_links_without_pairwise_verification(spark, visit_counts):
    pages = [f"{prose(0, 100)} page {n}" for n in range(800)]
    docs = documents(spark, [*pages, pages[5], prose(0, 100)])
    rows = jaccard_components(docs).collect()
    assert [(row.component_id, row.n_links) for row in rows] == [(0, 801)] * 802
    assert sum(visit_counts) <= 3


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, n) for n in range(500, 600)),
        (7, 7),
    ]
    with ScratchDir(spark) as scratch:
        edges_df = spark.createDataFrame(edges, "doc_id long, other long")
        actual = dict(connected_components(edges_df, scratch).collect())
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = prose(0, 200)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, "a"),
        (3, "b"),
        (4, None),
        (5, None),
    ]
    docs = spark.createDataFrame([*rows, (None, text)], "doc_id long, text string")
    docs = docs.withColumns(
        {name: lit(0) for name in ("place", "component_id", "tokens")}
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, text), (3, "b"), (4, None), (5, None), (None, text)]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, small_shop):
    docs = read_table(spark, small_shop, "documents").select("doc_id", "text").collect()
    actual = sorted(map(tuple, jobs.near_duplicate_groups(spark, small_shop).collect()))
    assert actual == reference_jaccard_join(docs, 4, 0.85)


def test_job_matches_reference_sql(spark, tiny_shop, out):
    edge_cases_df = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "doc_id", -1 - col("doc_id")
    )
    docs = (
        read_table(spark, tiny_shop, "documents")
        .select(edge_cases_df.columns)
        .union(edge_cases_df)
    )
    out.write_parquet("documents.parquet", docs)
    expected = run_sql(tiny_shop, NEAR_DUPLICATE_GROUPS, documents=docs)
    assert_same_rows(jobs.near_duplicate_groups(spark, out.path), expected)
