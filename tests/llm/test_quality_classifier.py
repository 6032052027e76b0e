"""Test the line CRF against brute-force enumeration and document scores against held-out labels."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from cartlift.llm import jobs, line_crf
from cartlift.llm.corpus import is_held_out, read_table
from cartlift.llm.line_crf import NUM_LEVELS, LineSequences, LineCrf
from cartlift.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Return synthetic low-quality text in uppercase with excessive punctuation."""
    return prose(seed, 100).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def training(spark):
    docs = documents(
        spark, [prose(n, 100) if n % 3 else make_corrupted_text(n) for n in range(60)]
    )
    return docs, spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(60)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = LineCrf(rng.normal(size=(6, NUM_LEVELS)) / 3, rng.normal(size=(2, 2)))
    bounds = np.array([0, 1, 8, 10, 15])
    levels = rng.integers(1, NUM_LEVELS, (15, 2))
    expected = []
    for start, end in itertools.pairwise(bounds):
        padded = np.pad(levels[start:end], ((1, 1), (0, 0)))
        emissions = [
            sum(
                crf.steps[f, : v + 1].sum()
                for f, v in enumerate(padded[n : n + 3].ravel())
            )
            for n in range(end - start)
        ]
        paths = np.array(list(itertools.product([0, 1], repeat=end - start)))
        weights = np.exp(
            paths @ emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        expected += list(weights @ (1 - paths) / weights.sum())
    assert crf.good_marginals(LineSequences(levels, bounds)) == pytest.approx(expected)


def test_gradient_matches_finite_differences(monkeypatch):
    rng = np.random.default_rng(1)

    def check_gradient(loss, point, iterations):
        point, step = rng.normal(size=len(point)) / 5, 1e-6 * rng.normal(
            size=len(point)
        )
        loss_delta = loss(point + step)[0] - loss(point - step)[0]
        assert loss_delta == pytest.approx(2 * loss(point)[1] @ step, rel=1e-5)
        return point

    monkeypatch.setattr(line_crf, "_minimize", check_gradient)
    sequences = LineSequences(rng.integers(1, NUM_LEVELS, (7, 2)), np.array([0, 3, 7]))
    LineCrf.fit(
        sequences, np.array([[1, 1, 1, 0, 1, 1, 0], [0, 0, 0, 1, 1, 1, 1]]), 0.5, 1
    )


def test_scores_lines_individually_and_weights_by_length(spark, model):
    text = f"{prose(100, 180)}\n{make_corrupted_text(101)}"
    row = score_quality(documents(spark, [text]), model).first()
    lengths = [len(line) + 1 for line in text.split("\n")]
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_long_and_duplicate_texts_and_preserves_other_columns(
    spark, model
):
    corrupted_tail_text = "\n".join(
        [prose(7, 20_000), *[make_corrupted_text(8)] * 2_000]
    )
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "a\n" * 300_000,
            corrupted_tail_text,
            make_corrupted_text(5),
            make_corrupted_text(5),
        ],
    )
    docs = docs.withColumns({"score": lit("old"), "fields": lit(1)})
    rows = by_id(score_quality(docs, model))
    scores = [rows[doc_id].score for doc_id in sorted(rows)]
    assert scores[:4] == [0, 0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[-3] < 0.2 and scores[-2] == scores[-1] < 0.1
    assert {row.fields for row in rows.values()} == {1}


def test_fit_ignores_duplicate_null_and_conflicting_labels(spark, training, model):
    docs, labels = training
    noisy_docs = docs.union(docs).union(
        spark.createDataFrame([(70, "a"), (None, "b")], docs.schema)
    )
    invalid_labels = spark.createDataFrame(
        [(70, 0), (70, 1), (1, None), (None, 0), (99, 1)], LABELS_SCHEMA
    )
    refit_model = fit_quality_model(
        noisy_docs, labels.union(labels).union(invalid_labels)
    )
    assert refit_model.steps == pytest.approx(model.steps)


def test_training_sample_respects_document_and_line_limits(training, monkeypatch):
    monkeypatch.setattr(
        LineCrf, "fit", lambda sequences, *_: np.diff(sequences.bounds).tolist()
    )
    assert fit_quality_model(*training, max_documents=5) == [3] * 5
    assert fit_quality_model(*training, max_lines=10) == [3] * 3


def test_empty_training_set_yields_neutral_score(spark):
    empty_df = documents(spark, [])
    empty_model = fit_quality_model(empty_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(empty_df, empty_model).collect() == []
    assert score_quality(documents(spark, ["a\nb"]), empty_model).first().score == 0.5


def test_job_predicts_held_out_labels_without_leakage(spark, small_shop, out):
    labels = read_table(spark, small_shop, "labels")
    flipped = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    out.write_parquet("labels.parquet", labels.withColumn("quality", flipped))
    out.write_parquet("documents.parquet", read_table(spark, small_shop, "documents"))
    scored_df = jobs.document_quality(spark, small_shop)
    assert by_id(scored_df) == by_id(jobs.document_quality(spark, out.path))
    held_out_rows = scored_df.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97
