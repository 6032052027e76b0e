"""Test that packing round-trips token IDs and the search improves on best-fit decreasing."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cartlift.llm import jobs
from cartlift.llm.corpus import read_table
from cartlift.llm.grouping_genetics import Island, lower_bound
from cartlift.llm.packing import (
    SearchConfig,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return len(free_space)


def make_triplet_lengths(num_bins):
    """Return item lengths that exactly fill ``num_bins`` bins of capacity 1000, three per bin."""
    pairs = np.random.default_rng(0).integers([380, 250], [490, 290], (num_bins, 2))
    return np.sort(np.append(pairs, 1000 - pairs.sum(1)))[::-1]


def test_sequences_round_trip_all_token_ids(spark, encode):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, prose(0, 30_000)]
    texts += [prose(seed, seed) for seed in range(1, 80)]
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, texts), 64),
        64,
        SearchConfig(shard_pieces=30),
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(pieces, 64) == len(sequences)
    restored = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(restored[piece.doc_id])
        assert piece.length == 64 or piece.piece == 0
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        ids = np.frombuffer(sequence.ids, "<u4", piece.length, 4 * piece.offset)
        restored[piece.doc_id] += ids.tolist()
    assert restored == dict(enumerate(map(encode, texts)))
    assert len(pieces) == sum(-(-len(ids) // 64) for ids in restored.values())


def test_crossover_and_mutation_produce_valid_packings():
    lengths = make_triplet_lengths(40)
    island = Island(lengths, 1000, np.random.default_rng(0))
    first, second = island.settle(2)
    assert first.max() + 1 == best_fit_decreasing(lengths, 1000)
    for _ in range(50):
        first, second = island.crossover(first, second), island.mutate(first)
        for bins in (first, second):
            loads = np.bincount(bins, lengths)
            assert 0 < loads.min() and loads.max() <= 1000


def test_genetic_search_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = make_triplet_lengths(100)
    pieces = spark.createDataFrame(
        [(int(length),) for length in lengths], "length long"
    )
    packed_rows = pack_pieces(pieces, 1000).collect()
    assert (
        100
        <= count_valid_sequences(packed_rows, 1000)
        < best_fit_decreasing(lengths, 1000)
    )
    assert sorted(packed_rows) == sorted(pack_pieces(pieces, 1000).collect())


@pytest.mark.parametrize(
    ("lengths", "capacity", "bound"),
    [
        ([6, 6, 6], 10, 3),
        ([5, 5, 5], 10, 2),
        ([7, 7, 4, 4, 4], 10, 4),
        ([5, 4], 9, 1),
        ([1], 2, 1),
    ],
)
def test_lower_bound_matches_known_values(lengths, capacity, bound):
    assert lower_bound(np.array(lengths), capacity) == bound


def test_distributes_identical_rows_and_preserves_other_columns(spark):
    extra_cols = {"number": lit("mine"), "shard": lit(-1), "offset": lit("old")}
    extra_cols["a.b"] = lit(0)
    pieces = spark.range(3000).select(lit(3).alias("length")).withColumns(extra_cols)
    packed_rows = pack_pieces(pieces, 10, SearchConfig(shard_pieces=500)).collect()
    assert (
        len(packed_rows) == 3000
        and 1000 <= count_valid_sequences(packed_rows, 10) <= 1006
    )
    assert {(row.number, row.shard) for row in packed_rows} == {("mine", -1)}


def test_invalid_lengths_are_unassigned_and_empty_input_returns_no_rows(spark):
    pieces = spark.createDataFrame([(None,), (0,), (11,)], "length long")
    assert [row[1:] for row in pack_pieces(pieces, 10).collect()] == [(None, None)] * 3
    assert (
        assemble_sequences(
            pack_pieces(split_into_pieces(documents(spark, [])))
        ).collect()
        == []
    )


def test_job_produces_near_optimal_packing(spark, small_shop, encode):
    docs = read_table(spark, small_shop, "documents").collect()
    ids_by_doc = {row.doc_id: encode(row.text) for row in docs}
    pieces = jobs.packed_pieces(spark, small_shop).collect()
    for piece in pieces:
        expected_ids = ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths = np.array([piece.length for piece in pieces])
    assert lengths.sum() == sum(map(len, ids_by_doc.values()))
    assert count_valid_sequences(pieces, 2048) <= lower_bound(lengths, 2048) + 1
