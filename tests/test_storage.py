"""Round-trip tests for file storage, keyed tables and the shared checkpoint directory."""

import re
from datetime import datetime
from types import SimpleNamespace

import pytest

from cartlift.plans.catalogue import get_current_properties_table, merge_properties
from cartlift.plans.sql import load_statement
from cartlift.sources import lookup_table, schemas
from cartlift.sources.keyed_table import KeyedTable
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import ScratchDir, materialize, get_checkpoint_root
from tests.awkward_shop import EDGE_CASE_TEXTS
from tests.support import assert_rows, assert_same_rows, get_executed_plan, run_sql, utc

KEY_VALUE_SCHEMA = schemas.schema(key=schemas.BIGINT, value=schemas.STRING)


def test_csv_round_trip_preserves_text_except_empty_strings(spark, out):
    df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_TEXTS)), KEY_VALUE_SCHEMA
    ).coalesce(1)
    expected = [(key, text or None) for key, text in enumerate(EDGE_CASE_TEXTS)]
    assert_rows(out.write_csv("texts", df), expected)


def test_csv_has_header_and_minute_precision_utc_timestamps(spark, out, tmp_path):
    df = spark.createDataFrame(
        [(utc("2015-08-31 23:59"),)], "timestamp timestamp"
    ).coalesce(1)
    assert_rows(out.write_csv("times", df), [(datetime(2015, 8, 31, 23, 59),)])
    [file] = tmp_path.glob("out/times/*.csv")
    assert file.read_text() == "timestamp\n2015-08-31 23:59\n"


def test_write_overwrites_only_target_table(spark, out):
    other_df = out.write_parquet("other", spark.range(3))
    out.write_parquet("table", spark.range(10))
    assert out.write_parquet("table", spark.range(2)).count() == 2
    assert other_df.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_keyed_table_upserts_match_dict_across_compactions(spark, out):
    table = KeyedTable(out, KEY_VALUE_SCHEMA, ["key"], merge_every=3)
    expected = {}
    assert table.read().isEmpty()
    for version in range(7):
        changes = {version: "new", version // 2: f"changed in {version}"}
        table.upsert(spark.createDataFrame(changes.items(), KEY_VALUE_SCHEMA), version)
        expected |= changes
        assert_rows(table.read(), expected.items())
    [scanned_dir] = {file.split("/")[-3] for file in table.read().inputFiles()}
    assert scanned_dir.startswith("version-6-")


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, out):
    table = KeyedTable(out, KEY_VALUE_SCHEMA, ["key"], merge_every=3)
    table.upsert(
        spark.range(200_000).selectExpr("id AS key", "md5(string(id)) AS value"), 0
    )
    base_files = set(table.read().inputFiles())
    for version in range(1, 16):
        table.upsert(
            spark.sql(f"SELECT {version}L AS key, 'changed' AS value"), version
        )
    assert base_files < set(table.read().inputFiles()) and len(out.names()) <= 6
    assert table.read().filter("value = 'changed'").count() == 15


def test_lookup_prunes_partitions_by_key(spark, monkeypatch):
    monkeypatch.setattr(lookup_table, "ROWS_PER_BUCKET", 500)
    table = lookup_table.LookupTable.build(spark.range(10_000), "id")
    matched_df = table.rows_of(spark.range(77, 78))
    assert [tuple(row) for row in matched_df.collect()] == [(77,)]
    assert table.buckets == 20
    assert re.search(
        r"PartitionFilters: \[[^]]*bucket#\d+L = ", get_executed_plan(matched_df)
    )


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with ScratchDir(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
    assert not scratch.folder.exists()


def test_keyed_table_ignores_replays_and_uncommitted_writes(spark, out):
    def make_df(value):
        return spark.createDataFrame([(1, value)], KEY_VALUE_SCHEMA)

    table = KeyedTable(out, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_df("committed"), 0)
    table.upsert(make_df("replayed"), 0)
    out.write_parquet("version=1", make_df("never committed"))
    assert_rows(table.read(), [(1, "committed")])
    table.upsert(make_df("repeated"), table.next_version())
    assert_rows(table.read(), [(1, "repeated")])
    with pytest.raises(ValueError, match="is at version 1"):
        table.upsert(make_df("from a stream that started over"), 0)


def test_property_merges_are_commutative_and_idempotent(spark, awkward_shop, out):
    shop = ShopDataset(spark, awkward_shop)
    table = get_current_properties_table(out)
    for part in "bab":
        merge_properties(table, shop.table(f"item_properties_{part}"))
    assert table.written_in(2).isEmpty()
    assert_same_rows(
        table.read(), run_sql(awkward_shop, load_statement("upsert_latest_properties"))
    )
