"""Tests for text metrics against a reference implementation, and for calibrated error bounds."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, nullif, when

from cartlift.functions.numbers import hashed_uniform
from cartlift.llm import jobs
from cartlift.llm.corpus import read_table
from cartlift.llm.quality_rules import (
    NO_CUTOFFS,
    Certificate,
    Thresholds,
    apply_rules,
    binomial_upper_bound,
    calibrate_thresholds,
    compute_text_metrics,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose, split_words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    covered = {
        i + d for i, gram in enumerate(trigrams) if counts[gram] > 1 for d in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


def simulate_measures(spark, num_docs):
    """Generate synthetic metrics with high symbol counts for both bad documents and good code."""
    is_good = hashed_uniform(1, "id") < 0.5
    lang = when(col("id") % 100 == 0, "rare").when(col("id") % 100 == 1, lit(None))
    lang = lang.when(col("id") % 2 == 0, "code").otherwise("prose")
    rand = hashed_uniform(2, "id")
    symbols = (
        when(~is_good, 30 + 70 * rand)
        .when(lang == "code", 60 * rand)
        .otherwise(10 * rand)
    )
    constants = {"n_words": 100, "word_chars": 500, "n_lines": 5}
    constants |= dict.fromkeys(["n_dup_lines", "n_repeat_words", "n_capitals"], 0)
    df = spark.range(num_docs).select(
        col("id").alias("doc_id"),
        lang.alias("lang"),
        symbols.cast("long").alias("n_symbols"),
        is_good.cast("int").alias("quality"),
    )
    return df.withColumns({name: lit(value) for name, value in constants.items()})


def test_text_metrics_match_reference(spark, tiny_shop):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b",
        "c a b",
        "c",
        "<#*$%&|>",
    ]
    texts += [prose(0, 200_000, "ab")]
    texts += [row.text for row in read_table(spark, tiny_shop, "documents").collect()]
    rows = by_id(
        compute_text_metrics(documents(spark, texts).withColumn("n_words", lit("old")))
    )
    for doc_id, text in enumerate(texts):
        assert [rows[doc_id][name] for name in MEASURES] == reference_measures(text)


@pytest.mark.parametrize(("events", "trials"), [(0, 59), (3, 200), (40, 1000)])
def test_binomial_upper_bound_is_exact(events, trials):
    rate = binomial_upper_bound(events, trials, 0.05)
    terms = [
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    ]
    assert sum(terms) == pytest.approx(0.05)
    assert binomial_upper_bound(0, 0, 0.05) == 1


def test_false_rejection_rate_is_bounded_per_stratum_on_unlabelled_documents(spark):
    metrics_df = simulate_measures(spark, 60_000)
    labels_df = metrics_df.filter("doc_id < 6000").select("doc_id", "quality")
    thresholds = calibrate_thresholds(metrics_df, labels_df)
    assert thresholds.by_stratum.keys() == {"code", "prose"}
    assert thresholds == calibrate_thresholds(
        metrics_df.union(metrics_df), labels_df.union(labels_df)
    )
    code_cert = thresholds.by_stratum["code"]
    corrected = binomial_upper_bound(code_cert.good_rejected, code_cert.good, 0.05 / 3)
    assert (
        code_cert.false_rejection_bound == pytest.approx(corrected)
        and corrected <= 0.05
    )

    verdicts_df = apply_rules(metrics_df.filter("doc_id >= 6000"), thresholds)
    rates_df = verdicts_df.groupBy("lang", "quality").agg(
        avg((~col("kept")).cast("int"))
    )
    rejection_rates = {
        (lang, quality): rate for lang, quality, rate in rates_df.collect()
    }
    assert rejection_rates["code", 1] <= 0.05 and rejection_rates["prose", 1] <= 0.05
    assert rejection_rates["prose", 0] > rejection_rates["code", 0] > 0.5
    assert rejection_rates["rare", 0] == rejection_rates[None, 0] == 0


def test_many_strata_are_calibrated_independently(spark):
    # Synthetic metrics: 520 strata; only the last has good documents with high symbol counts.
    lang = col("doc_id") % 520
    is_good = (col("doc_id") < 520 * 330) | ((lang < 500) & (col("doc_id") < 520 * 430))
    symbols = when(is_good & (lang < 519), 0).otherwise(50)
    columns = {"lang": lang, "quality": is_good.cast("int"), "n_symbols": symbols}
    metrics_df = simulate_measures(spark, 520 * 500).withColumns(columns)
    thresholds = calibrate_thresholds(
        metrics_df, metrics_df.select("doc_id", "quality")
    )
    assert len(thresholds.by_stratum) == 520
    rejected_df = (
        apply_rules(metrics_df, thresholds).filter("not kept").select("lang", "quality")
    )
    assert set(rejected_df.distinct().collect()) == {
        (stratum, 0) for stratum in range(519)
    }


def test_stratum_with_few_labels_does_not_inherit_cutoffs(spark):
    # Synthetic metrics: a few code documents and many prose ones, with prose in the null stratum.
    mixed_df = simulate_measures(spark, 12_000).filter(
        "lang = 'prose' or (lang = 'code' and doc_id < 100)"
    )
    metrics_df = mixed_df.withColumn("lang", nullif("lang", lit("prose")))
    thresholds = calibrate_thresholds(
        metrics_df, metrics_df.select("doc_id", "quality")
    )
    rejected_df = (
        apply_rules(metrics_df, thresholds).filter("not kept").select("lang", "quality")
    )
    assert set(rejected_df.distinct().collect()) == {(None, 0)}


def test_document_at_cutoff_passes(spark):
    default_cert = Certificate((25, *NO_CUTOFFS[1:]), 0, 0, 0, 0.0)
    verdicts = apply_rules(
        simulate_measures(spark, 500), Thresholds("lang", {}, default_cert)
    ).collect()
    assert all(
        row.broken_rules == ["symbols"] * (row.n_symbols > 25) for row in verdicts
    )
    assert any(row.n_symbols == 25 and row.kept for row in verdicts)


def test_only_base_rules_apply_without_labels(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(["x"] * n_repeated + [f"w{n}" for n in range(n_unique)])

    texts = [
        None,
        make_text(0, 49),
        make_text(0, 50),
        make_text(25, 25),
        make_text(26, 24),
    ]
    metrics_df = compute_text_metrics(
        documents(spark, texts).withColumn("lang", lit(None))
    )
    labels_df = spark.createDataFrame(
        [(2, None), (None, 1)], "doc_id long, quality int"
    )
    rows = by_id(apply_rules(metrics_df, calibrate_thresholds(metrics_df, labels_df)))
    assert [rows[doc_id].kept for doc_id in range(5)] == [
        False,
        False,
        True,
        True,
        False,
    ]
    assert all(row.kept != row.base_failed for row in rows.values())
    empty_df = metrics_df.limit(0)
    assert (
        apply_rules(
            empty_df, calibrate_thresholds(empty_df, labels_df.limit(0))
        ).collect()
        == []
    )


def test_job_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_shop):
    verdicts_df = jobs.rule_verdicts(spark, medium_shop).filter("not base_failed")
    rows = verdicts_df.join(
        read_table(spark, medium_shop, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1
