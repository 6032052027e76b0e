"""Validate each pipeline stage against the output of the previous stage."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cartlift.llm.corpus import read_table
from tests.llm.support import EDGE_CASE_TEXTS, by_id, prose, split_words
from tests.llm.test_jaccard_join import reference_jaccard_join
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import count_valid_sequences

SCHEMA = "doc_id long, text string, lang string, source string"


def run_stages(spark, data_dir, out):
    corpus_pipeline.run(spark, data_dir, out.path)
    return [spark.read.parquet(out.path_of(name)) for name, _ in corpus_pipeline.STAGES]


def count_words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row.source] += len(split_words(row.text))
    return word_counts


def test_each_stage_produces_expected_output(spark, small_shop, out):
    input_df = read_table(spark, small_shop, "documents")
    *stage_dfs, packed_df = run_stages(spark, small_shop, out)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    docs, filtered, deduped, pseudonymized = map(by_id, [input_df, *stage_dfs[:3]])

    assert filtered.items() <= docs.items() and len(filtered) >= 0.99 * len(docs)
    components = reference_jaccard_join([row[:2] for row in filtered.values()], 5, 0.8)
    assert deduped.keys() == {row[2] for row in components} < filtered.keys()
    assert pseudonymized.keys() == deduped.keys()
    assert all(
        pseudonymized[n].text != row.text
        for n, row in deduped.items()
        if "@" in row.text
    )
    assert all(len(row.text) == row.n_chars for row in pseudonymized.values())

    mixed = stage_dfs[3].collect()
    pieces = packed_df.collect()
    sampled_words = count_words_by_source(mixed)
    for source, target in reference_targets(
        count_words_by_source(pseudonymized.values())
    ).items():
        max_words = max(
            len(split_words(row.text))
            for row in pseudonymized.values()
            if row.source == source
        )
        assert sampled_words[source] == pytest.approx(target, abs=max_words / 2 + 1)
    assert Counter(x.doc_id for x in pieces if x.piece == 0) == Counter(
        x.doc_id for x in mixed
    )
    assert (
        count_valid_sequences(pieces, 2048)
        <= 1.01 * sum(len(x.ids) / 4 for x in pieces) / 2048
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, out):
    rows = [(n, prose(n, 80), "aa", "web") for n in range(40)]
    rows += [(100 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS[:4])]
    rows += [
        rows[0],
        (None, prose(50, 80), None, None),
        (51, prose(51, 60_000), "aa", None),
    ]
    rows += [(52, prose(52, 80, "бвгдеж"), None, "web")]
    extra_cols = [
        "score",
        "rejected",
        "lang_pred",
        "document",
        "pii_kinds",
        "copies",
        "size",
        "length",
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: lit("mine") for name in extra_cols}
    )
    out.write_parquet("documents.parquet", docs)
    *stage_dfs, packed_df = run_stages(spark, out.path, out)
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    deduped = by_id(stage_dfs[1])
    assert deduped.keys() == {*range(40), None, 51} and deduped[None].lang == "aa"
    assert {row[4:] for row in stage_dfs[3].collect()} == {("mine",) * len(extra_cols)}
    assert packed_df.filter("piece = 0").count() == stage_dfs[3].count()


def test_empty_corpus_returns_no_rows(spark, out):
    out.write_parquet("documents.parquet", spark.createDataFrame([], SCHEMA))
    assert corpus_pipeline.run(spark, out.path).collect() == []
