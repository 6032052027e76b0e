"""Test mixture targets against iterative redistribution and verify the rounding guarantees."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, repeat, when

from cartlift.llm import jobs
from cartlift.llm.corpus import read_table
from cartlift.llm.mixing import apply_mix, plan_mix
from cartlift.sources.storage import TableStore
from tests.llm.support import EDGE_CASE_TEXTS, by_id, split_words
from tests.support import get_executed_plan

SCHEMA = "doc_id long, source string, text string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_valid_mixture(plan, docs):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for doc in docs:
        assert plan[doc.doc_id].size == len(split_words(doc.text))
        sizes[doc.source] += plan[doc.doc_id].size
        rows_by_source[doc.source].append(plan[doc.doc_id])
    for source, target in reference_targets(sizes).items():
        rows = rows_by_source[source]
        assert {x.source_size for x in rows} == {sizes[source]}
        assert all(x.target == pytest.approx(target) for x in rows)
        assert (
            abs(sum(x.taken for x in rows) - target)
            <= max(x.size for x in rows) / 2 + 0.01
        )
        assert all(abs(x.copies - target / sizes[source]) < 1 for x in rows if x.size)
        assert all(x.taken == x.copies * x.size <= 3 * x.size for x in rows)


def test_job_meets_targets_without_python_udfs(spark, small_shop, monkeypatch):
    query_plans = []
    original_write = TableStore.write_parquet

    def record_plan_and_write(store, name, df, *args):
        query_plans.append(get_executed_plan(df))
        return original_write(store, name, df, *args)

    monkeypatch.setattr(TableStore, "write_parquet", record_plan_and_write)
    docs = read_table(spark, small_shop, "documents").collect()
    assert_valid_mixture(by_id(jobs.source_mix(spark, small_shop)), docs)
    assert query_plans and not re.search(
        "Python|Arrow|Pandas|RDD", "".join(query_plans)
    )


def test_handles_caps_null_sources_and_edge_case_texts_with_low_fan_in(spark):
    rows = [(n, "hot", "w " * (1 + n % 37)) for n in range(600)]
    rows += [(1000 + n, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    sources = ["", "Z", "😀", "\uffee", "a"]
    rows += [(2000 + n, source, "w " * 900 * n) for n, source in enumerate(sources)]
    docs = spark.createDataFrame([*rows, (None, "long", "w " * 200_000)], SCHEMA)
    plan = by_id(plan_mix(docs, (1, 2, 3), fan_in=6))
    assert_valid_mixture(plan, docs.collect())
    assert plan == by_id(plan_mix(docs.repartition(5), (1, 2, 3), fan_in=6))


def test_sampling_is_not_biased_by_document_length(spark):
    text = repeat(lit("w "), when(col("doc_id") % 2 == 0, 1).otherwise(40))
    docs = spark.range(8000).select(col("id").alias("doc_id"), lit("s").alias("source"))
    plan = plan_mix(docs.withColumn("text", text), {"s": 1}, budget=1.3).collect()
    for size in (1, 40):
        assert np.mean([x.copies for x in plan if x.size == size]) == pytest.approx(
            1.3, abs=0.03
        )
    assert abs(sum(row.taken for row in plan) - 1.3 * 4000 * 41) <= 20


def test_short_documents_offset_rounding_error_of_long_document(spark):
    rows = [(n, "s", "w " * 10) for n in range(1000)] + [(-1, "s", "w " * 10_000)]
    plan = plan_mix(spark.createDataFrame(rows, SCHEMA), {"s": 1}, budget=0.4).collect()
    assert sum(row.taken for row in plan) == 8000


def test_apply_mix_upsamples_rows_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "x y"),
        (3, "unnamed", "w " * 8),
    ]
    docs = spark.createDataFrame([*rows, (4, "a", None)], SCHEMA)
    docs = docs.withColumns(
        {name: lit("mine") for name in ("copies", "size", "key", "rate")}
    )
    mixed_df = apply_mix(docs, plan_mix(docs, {"a": 4, None: 3}))
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 4, None: 3}
    assert {row[3:] for row in mixed_df.collect()} == {("mine",) * 4}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert apply_mix(empty_df, plan_mix(empty_df, (1, 2, 3))).collect() == []
    with pytest.raises(ValueError):
        plan_mix(empty_df, (1, -1))
