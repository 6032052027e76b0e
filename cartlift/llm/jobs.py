"""Jobs that apply each operator to the tables in a corpus directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (see
``chat``), each stored as ``<name>.parquet``.
"""

import json
import logging
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size

from cartlift.llm import permutation_index
from cartlift.llm.chat import format_conversations
from cartlift.llm.corpus import is_held_out, read_table
from cartlift.llm.jaccard_join import jaccard_components
from cartlift.llm.language_id import fit_language_identifier, identify_languages
from cartlift.llm.mixing import plan_mix
from cartlift.llm.packing import split_into_pieces, pack_pieces
from cartlift.llm.pseudonyms import pseudonymize
from cartlift.llm.quality_classifier import fit_quality_model, score_quality
from cartlift.llm.quality_rules import (
    apply_rules,
    calibrate_thresholds,
    compute_text_metrics,
)
from cartlift.llm.token_counts import AllocationRule, count_tokens, prose_sections
from cartlift.sources.storage import materialize

SOURCE_WEIGHTS = (1, 2, 3)
PSEUDONYM_KEY_SETTING = "spark.cartlift.pseudonym.secret"
DEMO_KEY = "a key for trials, which everyone knows"


def section_token_counts(
    spark: SparkSession, data_dir: str, rule: AllocationRule = "majority"
) -> DataFrame:
    """Count each document's tokens, in total and by section (lead, opening and body)."""
    token_counts = count_tokens(_read_texts(spark, data_dir), prose_sections(), rule)
    return token_counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = _read_texts(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out())))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
        size("line_scores").alias("n_lines"),
        size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, capacity: int = 2048
) -> DataFrame:
    """Pack document chunks into training sequences and return their positions and checksums."""
    chunks = split_into_pieces(_read_texts(spark, data_dir), capacity)
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and rule results, using thresholds calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    thresholds = calibrate_thresholds(metrics, read_table(spark, data_dir, "labels"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = ["base_failed", "kept", "broken_rules"]
    return apply_rules(metrics, thresholds).select("doc_id", *metric_cols, *result_cols)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    identifier = fit_language_identifier(docs.filter(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), identifier)
    result_cols = ["lang_pred", "score", "cross_entropy", "rejected"]
    return predictions.select("doc_id", is_held_out().alias("held_out"), *result_cols)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document and report the kinds of PII detected."""
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark))
    return pseudonymized.select(
        "doc_id", "text", size("pii_kinds").alias("n_pseudonyms"), "pii_kinds"
    )


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan how many words to sample from each document, with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, seed=seed)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def formatted_conversations(
    spark: SparkSession, data_dir: str, tools_file: str | None = None
) -> DataFrame:
    """Format conversations as canonical JSON; ``tools_file`` maps tool names to JSON schemas."""
    tools = (
        json.loads(Path(tools_file).read_text(encoding="utf-8")) if tools_file else {}
    )
    return format_conversations(read_table(spark, data_dir, "conversations"), tools)


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_components(_read_texts(spark, data_dir), width, threshold)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbors of each vector whose id is divisible by ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return permutation_index.search(permutation_index.build_index(vectors), queries, k)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in ``PSEUDONYM_KEY_SETTING``, or warn and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning(
            "Anyone can reverse pseudonyms without %s", PSEUDONYM_KEY_SETTING
        )
    return key or DEMO_KEY


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
