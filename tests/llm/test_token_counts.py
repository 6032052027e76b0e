"""Tests for encoding and token allocation against ``tokenizers`` and a reference implementation."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit
from tokenizers import Tokenizer

from cartlift.llm import jobs, tokenizer
from cartlift.llm.token_counts import (
    count_tokens,
    concat_fields,
    prose_sections,
    section,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, prose

BYTE_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders():
    vocabulary = BYTE_BPE_PATH.read_text()
    return tokenizer.ChunkEncoder(vocabulary), tokenizer.Encoder(vocabulary)


def assert_same_encoding(encoders, texts):
    actual, expected = (
        [*encoder.ids(texts), *encoder.spans(texts)] for encoder in encoders
    )
    assert all(map(np.array_equal, actual, expected))


def test_chunk_encoder_is_used_only_for_plain_byte_level_vocabulary():
    assert (
        type(tokenizer.load_encoder(BYTE_BPE_PATH.read_text()))
        is tokenizer.ChunkEncoder
    )
    assert type(tokenizer.load_encoder(WORD_BPE_PATH.read_text())) is tokenizer.Encoder


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\u00a0\u2028'sdlaZ9!?é漢😀", max_size=30), max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_encoding(encoders, pa.array(texts, pa.string()))


def test_chunked_encoding_matches_on_corpus_and_after_cache_eviction(
    encoders, small_shop, monkeypatch
):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_BYTES", 500_000)
    texts = pq.read_table(f"{small_shop}/documents.parquet")["text"].combine_chunks()
    for start in range(0, len(texts), 200):
        assert_same_encoding(encoders, texts[start : start + 200])
    for text in [
        *EDGE_CASE_TEXTS[1:],
        "a" * 19_000,
        " " * 19_000 + "a",
        "\n" * 1_100_000 + "é",
    ]:
        assert_same_encoding(encoders, pa.array([text]))


def reference_token_allocation(offsets, spans, rule):
    token_counts = [0.0] * len(spans)
    for start, end in offsets:
        overlaps = {i: min(end, b) - max(start, a) for i, (a, b) in enumerate(spans)}
        overlaps = {i: size for i, size in overlaps.items() if size > 0}
        if overlaps and rule != "proportional":
            index_by_rule = {"first": min(overlaps), "last": max(overlaps)}
            overlaps = {index_by_rule.get(rule, max(overlaps, key=overlaps.get)): 1}
        for index, size in overlaps.items():
            token_counts[index] += size / sum(overlaps.values())
    return token_counts


@pytest.mark.parametrize(
    ("rule", "vocabulary"),
    [(rule, BYTE_BPE_PATH) for rule in ("first", "last", "majority", "proportional")]
    + [("majority", WORD_BPE_PATH)],
)
def test_token_counts_match_reference_allocation(spark, rule, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "international cooperation", prose(1, 60_000)]
    spans = [(0, 2), (2, 3), (3, 3), (3, 9), (17, 19), (19, 10**9)]
    sections = array(*(section(str(span), *span) for span in spans))
    actual = by_id(
        count_tokens(documents(spark, texts), sections, rule, str(vocabulary))
    )
    encoder = Tokenizer.from_file(str(vocabulary))
    for doc_id, text in enumerate(texts):
        offsets = encoder.encode(text or "", add_special_tokens=False).offsets
        row, expected = actual[doc_id], reference_token_allocation(offsets, spans, rule)
        assert [sec.tokens for sec in row.sections] == pytest.approx(expected)
        assert (
            row.n_tokens == len(offsets) == pytest.approx(sum(expected) + row.n_outside)
        )


def test_sections_are_ordered_and_made_disjoint(spark):
    sections = array(
        section("late", 4, None),
        lit(None),
        section("early", -5, 7),
        section("inverted", 9, 2),
    )
    row = count_tokens(documents(spark, ["one two three"]), sections).first()
    assert [tuple(sec) for sec in row.sections] == [
        ("early", 0, 7, 2.0),
        ("late", 7, 13, 1.0),
        ("inverted", 13, 13, 0.0),
    ]
    row = count_tokens(documents(spark, ["one two three"]), lit(None)).first()
    assert (row.n_tokens, row.n_outside, row.sections) == (3, 3, [])


def test_fields_are_encoded_together_preserving_duplicates_and_other_columns(spark):
    schema = "title string, note string, text string, n_tokens string, fields int"
    df = spark.createDataFrame([("inter", None, "national", "old", 7)] * 2, schema)
    concatenated_df = concat_fields(df, ["title", "note", "text"], separator="")
    first, second = count_tokens(concatenated_df, col("sections")).collect()
    assert first == second and first.fields == 7
    assert (first.text, first.n_tokens, first.n_crossing) == ("international", 1, 1)
    assert [sec.tokens for sec in first.sections] == [0, 0, 1]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), prose_sections()).collect() == []


def test_job_allocates_every_token_to_a_section(spark, tiny_shop):
    rows = by_id(jobs.section_token_counts(spark, tiny_shop)).values()
    assert len(rows) == 200
    assert all(
        row.n_tokens == sum(sec.tokens for sec in row.sections) > 0 for row in rows
    )
    assert any(row.n_crossing for row in rows)
