"""Pack documents into fixed-length training sequences, splitting only those that are too long.

``split_into_pieces`` tokenizes and splits the documents, ``pack_pieces`` assigns each piece to a
sequence, and ``assemble_sequences`` concatenates the token ids. The bin-packing search uses only
the piece lengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlift.llm import arrays
from cartlift.llm.corpus import configure_session, unique_column_name, sanitized_text
from cartlift.llm.grouping_genetics import Island
from cartlift.llm.tokenizer import load_encoder, broadcast_vocabulary
from cartlift.operators.joins import broadcast_if_small
from cartlift.sources.storage import materialize

PIECES_SCHEMA = "pieces array<struct<start: long, length: long, ids: binary>>"
PACKINGS_SCHEMA = "shard long, island int, lengths array<int>, bins array<int>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the island-model genetic algorithm used by ``pack_pieces``.

    Pieces are hash-partitioned into shards of about ``shard_pieces``. Each shard is solved on
    several ``islands``, each with its own ``population``. An epoch is one Spark stage of
    ``generations``, after which each island's best packing migrates to the next island in a ring.
    """

    shard_pieces: int = 4000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 10
    seed: int = 0


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 0,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Tokenize and split documents into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``eos_id`` is appended to the tokens of each ``text``; a null or empty text yields only that id.
    Documents longer than ``capacity`` are split into pieces of that length, except that the first
    may be shorter. ``ids`` holds little-endian 32-bit integers. ``vocabulary_path`` points to a
    ``tokenizers`` file. Rows are processed independently, so duplicate rows yield duplicate pieces.
    """
    configure_session(docs.sparkSession)
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def encode_and_split(texts: pa.Array) -> dict:
        ids, token_offsets = load_encoder(vocabulary_broadcast.value).ids(texts)
        ids = np.insert(ids, token_offsets[1:], eos_id).astype("<u4")
        doc_lengths = np.diff(token_offsets) + 1
        doc_piece_offsets = arrays.sizes_to_offsets(-(-doc_lengths // capacity))
        lengths = np.full(doc_piece_offsets[-1], capacity)
        lengths[doc_piece_offsets[:-1]] = (doc_lengths - 1) % capacity + 1
        piece_offsets = arrays.sizes_to_offsets(lengths)
        starts = (
            piece_offsets[:-1]
            - arrays.sizes_to_offsets(doc_lengths)[
                arrays.offsets_to_segment_ids(doc_piece_offsets)
            ]
        )
        pieces = {
            "start": starts,
            "length": lengths,
            "ids": arrays.binary_array(ids, piece_offsets),
        }
        return {
            "pieces": arrays.list_array(arrays.struct_array(pieces), doc_piece_offsets)
        }

    split_udf = arrays.make_arrow_udf(encode_and_split, PIECES_SCHEMA)
    encoded = docs.select("doc_id", split_udf(sanitized_text()).alias("cut"))
    pieces = encoded.select("doc_id", posexplode("cut.pieces").alias("piece", "fields"))
    return pieces.select("doc_id", "piece", "fields.*")


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences hold at most ``capacity`` tokens, contiguous from offset 0. A full-length piece gets
    its own sequence. The rest are packed by a grouping genetic algorithm, which never uses more
    sequences per shard than best-fit decreasing and stops once a packing is provably optimal.

    Duplicate rows are packed independently. Rows whose length is null, below 1 or above
    ``capacity`` get nulls. The result is deterministic for the same input and partitioning.
    """
    configure_session(pieces.sparkSession)
    id_col = unique_column_name(pieces, "number")
    length = col("length")
    # Materialize the nondeterministic row ids so that recomputation cannot change them.
    indexed = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            id_col, monotonically_increasing_id()
        )
    )
    partial_pieces = indexed.filter(length.between(1, capacity - 1))
    n_shards = max(1, round(partial_pieces.count() / config.shard_pieces))
    shard = pmod(xxhash64(lit(config.seed), id_col), n_shards)
    items = partial_pieces.select(
        shard.alias("shard"), length.cast("int"), col(id_col).alias("item")
    )
    assignments = materialize(
        _pack(items, capacity, config).withColumnRenamed("item", id_col)
    )

    is_full = length == capacity
    full_assignment = {"sequence_id": col(id_col), "offset": lit(0)}
    columns = {
        name: when(is_full, full_assignment[name]).otherwise(col(name))
        for name in full_assignment
    }
    return (
        indexed.join(broadcast_if_small(assignments), id_col, "left")
        .withColumns(columns)
        .drop(id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``length``, token ``ids``, ``doc_ids`` and their start ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    return sequences.agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack(items: DataFrame, capacity: int, config: SearchConfig) -> DataFrame:
    """Assign each ``item`` a sequence and offset. A sequence takes the id of its longest item."""
    lengths = sort_array(collect_list("length"), asc=False).alias("lengths")
    packings = items.groupBy("shard").agg(lengths)
    packings = packings.withColumn("island", explode(lit(list(range(config.islands)))))
    packings = packings.withColumn("bins", lit(None).cast("array<int>"))
    for epoch in range(config.epochs):
        packings = _run_epoch(packings, capacity, config, epoch)

    def apply_best_packing(shard_items: pa.Table, elites: pa.Table) -> pa.Table:
        shard_items = shard_items.sort_by(
            [("length", "descending"), ("item", "ascending")]
        )
        lengths = shard_items["length"].to_numpy()
        island = Island(lengths, capacity, np.random.default_rng(config.seed))
        (bins,) = island.evolve(_read_population(elites), size=1, generations=0)
        order = np.argsort(bins, kind="stable")
        bin_starts = np.searchsorted(bins[order], bins[order])
        item_ids = shard_items["item"].to_numpy()[order]
        shard_offsets = arrays.sizes_to_offsets(lengths[order])
        offsets = shard_offsets[:-1] - shard_offsets[bin_starts]
        return pa.table(
            {"item": item_ids, "sequence_id": item_ids[bin_starts], "offset": offsets}
        )

    shards = items.groupBy("shard").cogroup(packings.drop("lengths").groupBy("shard"))
    return shards.applyInArrow(
        apply_best_packing, "item long, sequence_id long, offset long"
    )


def _run_epoch(
    packings: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island.

    The final epoch keeps only each island's best packing.
    """

    def evolve_island(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        island_id = rows["island"][0].as_py()
        lengths = rows["lengths"][0].values.to_numpy()
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, shard, island_id, epoch]),
        )
        population = _read_population(rows) or island.settle(config.population)
        population = island.evolve(population, config.population, config.generations)
        retained = population if epoch + 1 < config.epochs else []
        target_islands = [(island_id + 1) % config.islands] + [island_id] * len(
            retained
        )
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": [lengths] * len(target_islands),
                "bins": [bins.astype(np.int32) for bins in [population[0], *retained]],
            }
        )

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, PACKINGS_SCHEMA
    )


def _read_population(rows: pa.Table) -> list[np.ndarray]:
    return [bins.astype(np.int64) for bins in rows["bins"].drop_null().to_numpy()]
