"""Documents as sets of word shingles, globally ordered by ascending document frequency.

Shingles unique to one document cannot contribute to an overlap, so only their count is kept.
Every other shingle becomes a *token*: an integer whose high bits encode its document frequency.
Most documents have too few tokens to be similar to any other and are pruned early.

A corpus has about as many shingles as words, so they are shuffled as packed arrays, one per batch
and bucket, rather than as individual rows.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, lit, shiftright

from cartlift.llm import arrays
from cartlift.llm.corpus import sanitized_text, expand_struct
from cartlift.session import get_shuffle_partitions, get_task_slots

SHINGLES_PER_BUCKET = 500_000
# A batch reports shingles found in at least this many of its documents. A shingle is a hot key
# if its reported counts sum to at least MIN_HOT_HOLDERS.
MIN_REPORTED_DOC_FREQUENCY = 4
MIN_HOT_HOLDERS = 1_000
MAX_HOT_SHINGLES = 1_000_000

FREQUENCY_SHIFT = 55
STEPS_PER_DOUBLING = 4
# Modulus and multiplier of the MINSTD ("minimal standard") generator, used to hash document IDs.
SCATTER_MODULUS = 2**31 - 1
SCATTER_MULTIPLIER = 48271

PROFILE_SCHEMA = """
    n_shingles long, fingerprint binary, frequent array<struct<shingle: long, holders: long>>
"""
PACKED_SCHEMA = "bucket int, doc_gaps binary, values binary"
TOKENS_SCHEMA = "doc_id long, n_shingles long, copies long, tokens array<long>"


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    batch = arrays.SplitTexts(pc.ascii_lower(texts))
    vocabulary = batch.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        batch.word_codes
    ]
    padded = np.insert(word_hashes, np.repeat(batch.text_words[1:], width - 1), 0)
    n_words = np.diff(batch.text_words)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = arrays.concat_ranges(
        batch.text_words[:-1] + (width - 1) * np.arange(len(texts)), counts
    )
    hashes = arrays.hash_rows(arrays.sliding_windows(padded, width))[starts].view(
        np.int64
    )

    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], arrays.sizes_to_offsets(
        arrays.segment_sums(is_first, offsets)
    )


def profile_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Compute ``n_shingles`` and a 128-bit ``fingerprint`` of the shingle set for each ``doc_id``.

    The first row of each batch also reports the shingles that are ``frequent`` in the batch.
    """

    def profile_batch(texts: pa.Array) -> dict:
        hashes, offsets = shingle_hashes(texts, width)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(offsets.tolist())
        ]
        unique_hashes, doc_freqs = np.unique(hashes, return_counts=True)
        is_frequent = doc_freqs >= MIN_REPORTED_DOC_FREQUENCY
        frequent = arrays.struct_array(
            {"shingle": unique_hashes[is_frequent], "holders": doc_freqs[is_frequent]}
        )
        frequent_offsets = np.minimum(np.arange(len(offsets)), 1) * len(frequent)
        return {
            "n_shingles": np.diff(offsets),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "frequent": arrays.list_array(frequent, frequent_offsets),
        }

    profile_udf = arrays.make_arrow_udf(profile_batch, PROFILE_SCHEMA)
    return expand_struct(docs, profile_udf(sanitized_text())).drop("text")


def build_token_sets(
    docs: DataFrame,
    profiles: DataFrame,
    candidates: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build sorted ``tokens`` for the ``candidates`` (``doc_id``, ``n_shingles``, ``copies``)
    whose fraction of shingles shared with other documents is at least ``threshold``.

    Shingles are hash-partitioned into fixed-size buckets. Hot shingles are salted by document ID
    to avoid skew, and take their document frequency from ``profiles``.
    """
    spark = docs.sparkSession
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(get_task_slots(spark), -(-total_shingles // SHINGLES_PER_BUCKET))
    hot_shingles = spark.sparkContext.broadcast(_collect_hot_shingles(profiles))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = shingle_hashes(batch["text"], width)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            bucket_ids = (hashes >> 16) % n_buckets
            is_hot, _ = arrays.find_sorted(hot_shingles.value[0], hashes)
            bucket_ids[is_hot] = (
                _hash_doc_id(doc_ids[is_hot] + bucket_ids[is_hot]) % n_buckets
            )
            yield _pack(bucket_ids, doc_ids, hashes)

    def assign_tokens(rows: pa.Table) -> pa.Table:
        doc_ids, hashes = _unpack(rows)
        unique_hashes, inverse, doc_freqs = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        hot_hashes, hot_doc_freqs = hot_shingles.value
        shingle_ids = (
            len(hot_hashes)
            + np.cumsum(doc_freqs > 1) * n_buckets
            + rows["bucket"][0].as_py()
        )
        is_hot, hot_indices = arrays.find_sorted(hot_hashes, unique_hashes)
        shingle_ids[is_hot], doc_freqs[is_hot] = hot_indices, hot_doc_freqs[hot_indices]
        freq_bins = np.ceil(STEPS_PER_DOUBLING * np.log2(doc_freqs)).astype(np.int64)
        is_shared = (doc_freqs > 1)[inverse]
        doc_ids = doc_ids[is_shared]
        tokens = ((freq_bins << FREQUENCY_SHIFT) | shingle_ids)[inverse[is_shared]]
        return pa.table(_pack(_hash_doc_id(doc_ids) % n_buckets, doc_ids, tokens))

    def group_tokens_by_doc(bucket_docs: pa.Table, rows: pa.Table) -> pa.Table:
        doc_ids, tokens = _unpack(rows)
        order = np.lexsort([tokens, doc_ids])
        doc_ids = doc_ids[order]
        candidate_ids = bucket_docs["doc_id"].to_numpy()
        starts = np.searchsorted(doc_ids, candidate_ids)
        sizes = np.searchsorted(doc_ids, candidate_ids, side="right") - starts
        scaled_min_sizes = bucket_docs["n_shingles"].to_numpy() * threshold.numerator
        meets_threshold = sizes * threshold.denominator >= scaled_min_sizes
        selected_tokens = tokens[
            order[arrays.concat_ranges(starts[meets_threshold], sizes[meets_threshold])]
        ]
        token_lists = arrays.list_array(
            selected_tokens, arrays.sizes_to_offsets(sizes[meets_threshold])
        )
        return (
            bucket_docs.drop_columns("bucket")
            .filter(meets_threshold)
            .append_column("tokens", [token_lists])
        )

    texts = docs.select("doc_id", sanitized_text().alias("text"))
    # Buckets are equally sized, so round-robin assignment balances tasks better than hashing.
    n_partitions = min(n_buckets, get_shuffle_partitions(spark))
    shingle_postings = texts.mapInArrow(emit_postings, PACKED_SCHEMA).repartitionById(
        n_partitions, "bucket"
    )
    token_postings = shingle_postings.groupBy("bucket").applyInArrow(
        assign_tokens, PACKED_SCHEMA
    )
    doc_bucket = (_hash_doc_id(col("doc_id")) % n_buckets).cast("int").alias("bucket")
    docs_by_bucket = candidates.select(
        "doc_id", "n_shingles", "copies", doc_bucket
    ).groupBy("bucket")
    return docs_by_bucket.cogroup(token_postings.groupBy("bucket")).applyInArrow(
        group_tokens_by_doc, TOKENS_SCHEMA
    )


def approx_doc_frequency(token: Column) -> Column:
    """Decode the approximate document frequency from a token's high bits."""
    return F.pow(lit(2), shiftright(token, FREQUENCY_SHIFT) / STEPS_PER_DOUBLING)


def _collect_hot_shingles(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``MAX_HOT_SHINGLES`` sorted hashes and their reported document frequencies."""
    batch_counts = profiles.select(inline("frequent"))
    totals = batch_counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    ranked = totals.filter(col("holders") >= MIN_HOT_HOLDERS).orderBy(desc("holders"))
    hot_shingles = ranked.limit(MAX_HOT_SHINGLES).toArrow().sort_by("shingle")
    return hot_shingles["shingle"].to_numpy(), hot_shingles["holders"].to_numpy()


def _hash_doc_id(doc_id: np.ndarray | Column) -> np.ndarray | Column:
    """Return a non-negative hash that matches in NumPy and Spark despite different ``%`` semantics."""
    return (
        (doc_id % SCATTER_MODULUS + SCATTER_MODULUS)
        * SCATTER_MULTIPLIER
        % SCATTER_MODULUS
    )


def _pack(
    bucket_ids: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, delta-encoding IDs for better shuffle compression."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    doc_ids = doc_ids[order]
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = doc_ids[starts]
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "doc_gaps": arrays.binary_array(deltas, offsets),
            "values": arrays.binary_array(values[order], offsets),
        }
    )


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, byte_offsets = arrays.flatten_to_bytes(rows["doc_gaps"].combine_chunks())
    values, _ = arrays.flatten_to_bytes(rows["values"].combine_chunks())
    prefix_sums = arrays.sizes_to_offsets(deltas.view(np.int64))
    offsets = byte_offsets // 8
    return prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    ), values.view(np.int64)
