"""Test Kneser-Ney against the textbook recursion and language ID against held-out labels."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartlift.llm import jobs, kneser_ney
from cartlift.llm.corpus import read_table
from cartlift.llm.kneser_ney import (
    ALPHABET_SIZE,
    count_ngrams,
    estimate_models,
    with_scores,
)
from cartlift.llm.language_id import fit_language_identifier, identify_languages
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "aeilmn", "bb": "aoukrt", "cc": "αεικλ𐐨"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (prose(n, 150, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(60)
    ]
    rows += [(None, "aa"), ("123", "digits"), ("xyz", None), *[rows[0]] * 50]
    return fit_language_identifier(spark.createDataFrame(rows, LABELLED_SCHEMA))


def reference_ngrams(text, order):
    words = re.findall("[a-zé]+", text.lower())
    padded = " " * (order - 1) + "".join(f"{word} " for word in words)
    return [padded[n : n + order] for n in range(len(padded) - order + 1)]


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    backoff_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = np.clip(n1 / (n1 + 2 * n2), 0.1, 0.9) if n1 + n2 else 0.75
    return (
        max(counts[ngram] - discount, 0) + discount * len(context_counts) * backoff_prob
    ) / sum(context_counts)


def fit_models(spark, texts, order, max_broadcast):
    docs = documents(spark, texts).withColumns(
        {"lang": lit("aa"), "fold": col("doc_id")}
    )
    return estimate_models(count_ngrams(docs, order), order, max_broadcast)


def test_cross_entropy_matches_interpolated_recursion(spark):
    corpus = ["The cat sat; the CAT ran 3 times.", "  a café\nthat cat", "", "a"]
    counts = Counter(ngram for text in corpus for ngram in reference_ngrams(text, 3))
    texts = ["that cat", "zebra, café!", "t"]
    entropies, lengths = fit_models(spark, corpus, 3, 10_000).cross_entropies(
        pa.array(texts)
    )
    for text, (actual,), length in zip(texts, entropies, lengths, strict=True):
        expected = [
            -math.log2(reference_probability(counts, ngram))
            for ngram in reference_ngrams(text, 3)
        ]
        assert (actual, length) == pytest.approx((np.mean(expected), len(expected)))


@pytest.mark.parametrize("step", [1, 7, 100])
def test_scores_are_independent_of_chunk_size(spark, monkeypatch, step):
    models = fit_models(spark, [prose(0, 300)], 3, 10_000)
    texts = pa.array(["", prose(1, 60), *EDGE_CASE_TEXTS[1:], "1"])
    entropies, lengths = models.cross_entropies(texts)
    monkeypatch.setattr(kneser_ney, "NGRAMS_PER_STEP", step)
    chunked_entropies, chunked_lengths = models.cross_entropies(texts)
    assert np.array_equal(chunked_entropies, entropies) and np.array_equal(
        chunked_lengths, lengths
    )


def test_model_over_broadcast_limit_is_complete_and_normalized(spark):
    stored = fit_models(spark, [prose(0, 300)], 3, 200)
    counts = Counter(reference_ngrams(prose(0, 300), 3))
    cutoff = counts.most_common()[200][1]
    assert (
        0
        < stored.common_units.size
        == sum(count > cutoff for count in counts.values())
        <= 200
    )
    models = kneser_ney._pack_models(stored.entries.toArrow(), 3, stored.languages)
    assert len(models.grams[0].hashes) == len(
        {ngram[n:] for ngram in counts for n in range(3)}
    )
    for context in ["  ", "ae", "zz"]:
        ngrams = np.array(
            [[*map(ord, context), codepoint] for codepoint in range(ALPHABET_SIZE)],
            np.uint32,
        )
        assert next(models.probabilities(ngrams)).sum() == pytest.approx(1)


@pytest.mark.parametrize("max_broadcast", [0, 200])
def test_join_scoring_matches_broadcast_scoring(spark, max_broadcast):
    corpus = [prose(0, 300), prose(1, 50, ALPHABETS["cc"])]
    texts = [*EDGE_CASE_TEXTS, *corpus, *corpus, prose(2, 200_000)]
    broadcast_models = fit_models(spark, corpus, 3, 10_000)
    entropies, lengths = broadcast_models.cross_entropies(
        pa.array([text or "" for text in texts])
    )

    docs = documents(spark, texts).withColumns(
        {"digest": lit("mine"), "sums": lit("mine")}
    )
    stored = fit_models(spark, corpus, 3, max_broadcast)
    scored_df = with_scores(
        docs, stored, lambda b, n: {"b": b[:, 0], "n": n}, "b double, n long"
    )
    assert {n: tuple(row) for n, row in by_id(scored_df).items()} == {
        n: (n, text, "mine", "mine", entropies[n, 0], lengths[n])
        for n, text in enumerate(texts)
    }


def test_large_alphabet_does_not_affect_other_languages(spark):
    rows = [
        (prose(n, 150, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    # A synthetic language of random ideographs, with over a million n-grams of order three or less.
    ideographs = "".join(map(chr, range(0x4E00, 0x9FA0)))
    ideograph_rows = [(prose(n, 1200, ideographs), "zz") for n in range(100)]
    docs = documents(
        spark, [prose(99, 40, letters) for letters in [*ALPHABETS.values(), ideographs]]
    )

    def fit_and_predict(train_rows):
        model = fit_language_identifier(
            spark.createDataFrame(train_rows, LABELLED_SCHEMA)
        )
        predictions = by_id(identify_languages(docs, model))
        return [
            (predictions[n].lang_pred, predictions[n].cross_entropy) for n in range(4)
        ]

    *other_predictions, (ideograph_lang, _) = fit_and_predict(rows + ideograph_rows)
    assert other_predictions == fit_and_predict(rows)[:3] and ideograph_lang == "zz"


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    known = [prose(99, 40, letters) for letters in ALPHABETS.values()]
    unknown = [prose(99, 40, "бвгдеж"), prose(99, 40, "aeilmnoukrt")]
    rows = by_id(identify_languages(documents(spark, known + unknown), identifier))
    assert [rows[n].lang_pred for n in range(3)] == list(ALPHABETS)
    assert [rows[n].rejected for n in range(5)] == [False, False, False, True, True]
    assert all(row.lang_pred in ALPHABETS for row in rows.values())


def test_calibrated_threshold_rejects_similar_unseen_language(spark, identifier):
    known = [prose(n, 300, ALPHABETS["aa"]) for n in range(100, 120)]
    # A synthetic language similar to "aa", where one letter in 25 is out of vocabulary.
    similar = [prose(n, 300, 4 * ALPHABETS["aa"] + "s") for n in range(20)]
    rows = by_id(identify_languages(documents(spark, known + similar), identifier))
    assert [rows[n].rejected for n in range(40)] == [False] * 20 + [True] * 20


def test_false_rejection_controls_rejection_rate(spark):
    texts = [prose(n, 30, "aei") for n in range(3000)]
    train_df = documents(spark, texts[:2000]).withColumn("lang", lit("aa"))
    strict_model = fit_language_identifier(train_df, false_rejection=0.2)
    rows = identify_languages(documents(spark, texts[2000:]), strict_model).collect()
    assert np.mean([row.rejected for row in rows]) == pytest.approx(0.2, abs=0.1)


def test_handles_edge_case_texts_and_preserves_other_columns(spark, identifier):
    mixed_lang_text = (
        f"{prose(1, 20_000, ALPHABETS['aa'])} {prose(1, 200_000, ALPHABETS['bb'])}"
    )
    texts = [*EDGE_CASE_TEXTS, mixed_lang_text, mixed_lang_text]
    docs = documents(spark, texts).withColumns({"score": lit("old"), "lang": lit("cc")})
    rows = by_id(identify_languages(docs, identifier))
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        assert 0 <= row.score <= 1 and row.lang == "cc"
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in ALPHABETS
        else:
            assert row.rejected and (row.lang_pred, row.score) == ("und", 0)
            assert row.cross_entropy is None
    assert rows[len(texts) - 1][1:] == rows[len(texts) - 2][1:]
    assert rows[len(texts) - 1].lang_pred == "bb"


def test_breaks_language_ties_alphabetically(spark):
    tied_df = spark.createDataFrame(
        [("some words", "yy"), ("some words", "xx")], LABELLED_SCHEMA
    )
    rows = identify_languages(tied_df, fit_language_identifier(tied_df)).collect()
    assert [(row.lang_pred, row.score) for row in rows] == [("xx", 0.5)] * 2


def test_empty_training_set_yields_undetermined_language(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    empty_model = fit_language_identifier(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert (
        identify_languages(documents(spark, ["words"]), empty_model).first().lang_pred
        == "und"
    )


def test_job_identifies_languages_of_held_out_documents(spark, small_shop):
    docs = read_table(spark, small_shop, "documents")
    held_out_df = jobs.document_languages(spark, small_shop).filter("held_out")
    rows = held_out_df.join(docs, "doc_id").collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert np.mean([row.rejected for row in rows]) <= 0.01
