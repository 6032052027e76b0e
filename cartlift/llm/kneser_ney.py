"""Per-language character n-gram models with interpolated Kneser-Ney (Chen and Goodman, 1998).

Counting and estimation run in Spark; the fitted models are sorted arrays keyed by 64-bit hash.
Models too large to broadcast stay in a table and are loaded into arrays one shard at a time.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    right,
    sha2,
    struct,
    substring,
    transform,
    try_divide,
    unhex,
    xxhash64,
)

from cartlift.llm import arrays
from cartlift.llm.corpus import unique_column_name, sanitized_text, expand_struct
from cartlift.session import get_shuffle_partitions
from cartlift.sources.storage import ScratchDir, materialize

SPACE = ord(" ")
# Encoding takes about 50 bytes per n-gram, so even a single text is chunked to bound memory.
NGRAMS_PER_STEP = 1 << 20
# Target number of (n-gram, language) pairs scored per shard; the shard count scales to match.
PAIRS_PER_SHARD = 1 << 17
# Fixed-point unit for bits. Summing integers keeps totals independent of chunk boundaries.
BIT_UNIT = 2.0**-28
# Unigrams back off to a uniform distribution over roughly the number of Unicode letters.
ALPHABET_SIZE = 150_000
DEFAULT_DISCOUNT = 0.75
MIN_DISCOUNT = 0.1
MAX_DISCOUNT = 0.9


@dataclass(frozen=True)
class SortedHashLookup:
    """Lookup table of numeric values keyed by a sorted array of hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, hashes: np.ndarray, values: np.ndarray) -> Self:
        unique_hashes, codes = np.unique(hashes, return_inverse=True)
        return cls(unique_hashes, np.bincount(codes, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if it is not found."""
        found, indices = arrays.find_sorted(self.hashes, hashes)
        values = np.zeros(len(hashes))
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class CharacterModels:
    """In-memory models: each language's discounted n-gram probabilities and their sums by context.

    One minus a context's sum is the backoff weight given to the next lower order.
    """

    order: int
    languages: tuple[str, ...]
    grams: tuple[SortedHashLookup, ...]
    contexts: tuple[SortedHashLookup, ...]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each row's last code point given its context."""

        def factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return np.unique(arrays.hash_rows(rows), return_inverse=True)

        suffixes = [ngrams[:, start:] for start in reversed(range(self.order))]
        levels = [
            (*factorize_rows(rows), *factorize_rows(rows[:, :-1])) for rows in suffixes
        ]
        for ngram_lookup, context_lookup in zip(self.grams, self.contexts, strict=True):
            probs = 1 / ALPHABET_SIZE
            for ngram_hashes, ngram_codes, context_hashes, context_codes in levels:
                backoff = 1 - context_lookup.get(context_hashes)[context_codes]
                probs = ngram_lookup.get(ngram_hashes)[ngram_codes] + backoff * probs
            yield probs

    def surprises(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, each n-gram's surprisal as an integer count of ``BIT_UNIT``."""
        for probs in self.probabilities(ngrams):
            yield np.rint(-np.log2(probs) / BIT_UNIT).astype(np.int64)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``[text, language]`` matrix of bits per symbol, and each text's symbol count."""
        units = np.zeros((len(texts), len(self.languages)), np.int64)
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, codes, offsets in extract_character_ngrams(texts, self.order):
            lengths += np.diff(offsets)
            for lang_index, surprisals in enumerate(self.surprises(ngrams)):
                units[:, lang_index] += arrays.segment_sums(surprisals[codes], offsets)
        return _bits_per_symbol(units, lengths), lengths


@dataclass(frozen=True)
class StoredModels:
    """Table-backed models of any size: ``entries`` has one row per ``CharacterModels`` parameter.

    ``common_units`` is an ``[n-gram, language]`` matrix of precomputed surprisals for the sorted
    ``common_hashes``. It lets frequent n-grams skip the join and does not affect the scores.
    """

    order: int
    languages: tuple[str, ...]
    entries: DataFrame
    common_hashes: np.ndarray
    common_units: np.ndarray


Models = CharacterModels | StoredModels


def extract_character_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per chunk: the distinct n-grams as rows of code points, the row index of each
    occurrence, and each text's offsets into the occurrences.

    Each text is normalized to its lowercased runs of letters, each followed by one space, and is
    left-padded with spaces to provide context for its first letters.
    """
    symbols, offsets = _symbols(texts)
    symbols = np.insert(symbols, np.repeat(offsets[:-1], order - 1), SPACE)
    windows = arrays.sliding_windows(symbols, order)
    padding = (order - 1) * np.arange(len(texts))
    for chunk_start in range(0, offsets[-1], NGRAMS_PER_STEP):
        chunk_offsets = offsets.clip(chunk_start, chunk_start + NGRAMS_PER_STEP)
        starts = arrays.concat_ranges(
            chunk_offsets[:-1] + padding, np.diff(chunk_offsets)
        )
        hashes = arrays.hash_rows(windows[starts[0] : starts[-1] + 1])
        codes, unique_hashes = arrays.factorize(hashes[starts - starts[0]])
        window_indices = np.empty(len(unique_hashes), np.int64)
        window_indices[codes] = starts
        yield windows[window_indices], codes, chunk_offsets - chunk_start


def _symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terminated = arrays.append_newline(texts)
    data, _ = arrays.flatten_to_bytes(terminated)
    symbols = _symbol_table()[
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    ]
    keep_mask = symbols != SPACE
    keep_mask |= np.roll(keep_mask, 1)
    char_offsets = arrays.sizes_to_offsets(
        pc.utf8_length(terminated).to_numpy()
    ).tolist()
    lengths = [
        np.count_nonzero(keep_mask[start:end]) for start, end in pairwise(char_offsets)
    ]
    return symbols[keep_mask], arrays.sizes_to_offsets(lengths)


def count_ngrams(docs: DataFrame, order: int) -> DataFrame:
    """Count the character n-grams in ``text``, grouped by ``lang``, ``fold`` and ``gram``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(["lang", "fold"], use_threads=False)
                .aggregate([])
            )
            for lang, fold in zip(groups["lang"], groups["fold"], strict=True):
                in_group = pc.and_(
                    pc.equal(batch["lang"], lang), pc.equal(batch["fold"], fold)
                )
                for ngrams, codes, _ in extract_character_ngrams(
                    batch["text"].filter(in_group), order
                ):
                    keys = [pa.repeat(key, len(ngrams)) for key in (lang, fold)]
                    columns = [
                        *keys,
                        _code_points_to_strings(ngrams),
                        np.bincount(codes),
                    ]
                    yield pa.record_batch(columns, ["lang", "fold", "gram", "count"])

    texts = docs.select("lang", col("fold").cast("int"), sanitized_text().alias("text"))
    counts = texts.mapInArrow(
        count_partition, "lang string, fold int, gram string, count long"
    )
    return counts.groupBy("lang", "fold", "gram").agg(F.sum("count").alias("count"))


def estimate_models(
    counts: DataFrame,
    order: int,
    max_broadcast: int,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> Models:
    """Fit models on all n-grams from ``count_ngrams``; ``materialize_fn`` writes the model table.

    Models with at most ``max_broadcast`` parameters are held in memory. Larger models cache at most
    that many scores, for the most frequent n-grams, with the budget split evenly across languages.
    """
    entries = materialize_fn(_estimate_entries(counts, order))
    sizes = dict(entries.groupBy("lang").count().collect())
    languages = tuple(sorted(sizes))
    if sum(sizes.values()) <= max_broadcast:
        return _pack_models(entries.toArrow(), order, languages)

    # Each language contributes its own n-grams, each scored in every language, hence the square.
    max_per_language = max_broadcast // len(languages) ** 2
    with ScratchDir(counts.sparkSession) as scratch:
        frequent_ngrams = scratch.materialize(
            _frequent_ngrams(counts, max_per_language)
        )
        common_scores = _score_ngrams(
            frequent_ngrams, entries, order, languages
        ).toArrow()
    hashes = arrays.hash_rows(_strings_to_code_points(common_scores["gram"], order))
    units = _list_array_to_matrix(common_scores["units"], len(languages))
    sort_indices = np.argsort(hashes)
    return StoredModels(
        order, languages, entries, hashes[sort_indices], units[sort_indices]
    )


def with_scores(
    docs: DataFrame,
    models: Models,
    score_fn: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Add the columns that ``score_fn`` derives from the ``cross_entropies`` of each ``text``.

    Both model types produce identical scores. In-memory models are broadcast and need no shuffle.
    Stored models score the texts eagerly, and the result joins those scores back to the rows.
    """
    if isinstance(models, CharacterModels):
        broadcast_models = docs.sparkSession.sparkContext.broadcast(models)

        def score_texts(texts: pa.Array) -> dict:
            return score_fn(*broadcast_models.value.cross_entropies(texts))

        return expand_struct(
            docs, arrays.make_arrow_udf(score_texts, schema)(sanitized_text())
        )

    width = 1 + len(models.languages)

    def score_sums(lists: pa.Array) -> dict:
        matrix = _list_array_to_matrix(lists, width)
        return score_fn(_bits_per_symbol(matrix[:, 1:], matrix[:, 0]), matrix[:, 0])

    digest_col = unique_column_name(docs, "digest")
    sums_col = unique_column_name(docs, "sums")
    scored = _sum_surprisals(docs, models).toDF(digest_col, sums_col)
    joined = docs.withColumn(digest_col, _text_digest()).join(
        scored, digest_col, "left"
    )
    zero_sums = array_repeat(lit(0).cast("long"), width)
    fields = arrays.make_arrow_udf(score_sums, schema)(coalesce(sums_col, zero_sums))
    return expand_struct(joined, fields).drop(digest_col, sums_col)


def _estimate_entries(counts: DataFrame, order: int) -> DataFrame:
    """Estimate the discounted probability (``chance``) of each ``gram`` per ``lang``.

    Rows with ``is_context`` set hold the sum over all n-grams with that context instead.
    """
    count, width = col("count"), col("width")
    highest_order = counts.groupBy("lang", "gram").agg(F.sum(count).alias("count"))
    # Lower orders use continuation counts: the number of distinct preceding characters.
    suffixes = [right("gram", lit(size)) for size in range(2, order + 1)]
    distinct_suffixes = counts.select(
        "lang", explode(array(*suffixes)).alias("gram")
    ).distinct()
    lower_orders = distinct_suffixes.groupBy(
        "lang", substring("gram", 2, order).alias("gram")
    ).count()
    ngrams = highest_order.unionByName(lower_orders).withColumn("width", length("gram"))

    n1 = count_if(count == 1)
    n2 = count_if(count == 2)
    discount = coalesce(try_divide(n1, n1 + 2 * n2), lit(DEFAULT_DISCOUNT))
    discounts = ngrams.groupBy("lang", "width").agg(
        least(greatest(discount, lit(MIN_DISCOUNT)), lit(MAX_DISCOUNT)).alias(
            "discount"
        ),
    )
    # Window partitions are bounded: a context has at most one row per letter.
    context = left("gram", width - 1)
    context_window = Window.partitionBy("lang", context)
    with_context_counts = ngrams.withColumn(
        "context_count", F.sum(count).over(context_window)
    )
    with_discounts = with_context_counts.join(discounts, ["lang", "width"])
    prob = (count - col("discount")) / col("context_count")
    ngram_probs = with_discounts.select("lang", "gram", prob.alias("chance"))
    # Sum only integers so the result does not depend on row order.
    total_prob = 1 - F.max("discount") * F.count("*") / F.sum(count)
    context_totals = with_discounts.groupBy("lang", context.alias("gram")).agg(
        total_prob.alias("chance")
    )
    return ngram_probs.withColumn("is_context", lit(False)).unionByName(
        context_totals.withColumn("is_context", lit(True))
    )


def _frequent_ngrams(counts: DataFrame, max_per_language: int) -> DataFrame:
    """Return each language's most frequent n-grams, excluding ties that would exceed the limit."""
    occurrences = counts.groupBy("lang", "gram").agg(F.sum("count").alias("times"))
    # Rank the few distinct frequencies to avoid sorting a whole language in a single task.
    rank = F.sum("count").over(Window.partitionBy("lang").orderBy(desc("times")))
    ranked = occurrences.groupBy("lang", "times").count().withColumn("rank", rank)
    cutoffs = (
        ranked.filter(col("rank") <= max_per_language)
        .groupBy("lang")
        .agg(F.min("times").alias("least"))
    )
    frequent = occurrences.join(broadcast(cutoffs), "lang").filter(
        col("times") >= col("least")
    )
    return frequent.select("gram").distinct()


def _score_ngrams(
    ngrams: DataFrame, entries: DataFrame, order: int, languages: tuple[str, ...]
) -> DataFrame:
    """Compute per-language surprisals (``units``) for each ``gram`` in a materialized table.

    N-grams are sharded by hash, and each shard receives the entries for its suffixes and contexts.
    """

    def score_shard(shard_ngrams: pa.Table, shard_entries: pa.Table) -> pa.Table:
        models = _pack_models(shard_entries, order, languages)
        units = list(
            models.surprises(_strings_to_code_points(shard_ngrams["gram"], order))
        )
        return pa.table(
            {
                "gram": shard_ngrams["gram"],
                "units": _matrix_to_list_array(np.column_stack(units)),
            }
        )

    min_shards = 1 + ngrams.count() * len(languages) // PAIRS_PER_SHARD
    shard = pmod(
        xxhash64("gram"), max(min_shards, get_shuffle_partitions(ngrams.sparkSession))
    )
    join_keys = [
        struct(
            substring("gram", start + 1, order - start - is_context).alias("gram"),
            lit(is_context).alias("is_context"),
        )
        for start in range(order)
        for is_context in (False, True)
    ]
    required_keys = ngrams.select(
        shard.alias("shard"), inline(array(*join_keys))
    ).distinct()
    entries_by_shard = required_keys.join(entries, ["gram", "is_context"]).groupBy(
        "shard"
    )
    ngrams_by_shard = ngrams.select(shard.alias("shard"), "gram").groupBy("shard")
    return ngrams_by_shard.cogroup(entries_by_shard).applyInArrow(
        score_shard, "gram string, units array<long>"
    )


def _sum_surprisals(docs: DataFrame, models: StoredModels) -> DataFrame:
    """Return ``sums`` per text ``digest``: the symbol count, then total surprisal per language.

    Texts with no letters are omitted.
    """
    spark = docs.sparkSession
    order = models.order
    languages = models.languages
    broadcast_scores = spark.sparkContext.broadcast(
        (models.common_hashes, models.common_units)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in extract_character_ngrams(batch["text"], order):
                fields = _sum_common_surprisals(*chunk, *broadcast_scores.value)
                output_batch = pa.record_batch(
                    {"row": batch["row"], "digest": batch["digest"], **fields}
                )
                yield output_batch.filter(fields["length"] > 0)

    row_id = monotonically_increasing_id().alias("row")
    texts = docs.select(
        row_id, _text_digest().alias("digest"), sanitized_text().alias("text")
    )
    schema = """
        row long, digest binary, length long, units array<long>,
        rest array<struct<gram string, count long>>
    """
    with ScratchDir(spark) as scratch:
        partial_sums = scratch.materialize(
            texts.mapInArrow(compute_partial_sums, schema)
        )
        rare_counts = partial_sums.select("row", inline("rest"))
        rare_ngrams = scratch.materialize(rare_counts.select("gram").distinct())
        rare_scores = scratch.materialize(
            _score_ngrams(rare_ngrams, models.entries, order, languages)
        )
        weighted = transform("units", lambda units: units * col("count"))
        rare_terms = rare_counts.join(rare_scores, "gram").select(
            "row", lit(0), weighted
        )
        terms = partial_sums.select("row", "length", "units").union(rare_terms)
        sums = array(
            F.sum("length"), *(F.sum(col("units")[n]) for n in range(len(languages)))
        )
        totals = terms.groupBy("row").agg(sums.alias("sums"))
        return materialize(
            totals.join(partial_sums, "row").select("digest", "sums").distinct()
        )


def _sum_common_surprisals(
    ngrams: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    common_hashes: np.ndarray,
    units: np.ndarray,
) -> dict:
    """Return each text's length, common n-gram surprisal sums and rare n-gram counts in a chunk."""
    found, indices = arrays.find_sorted(common_hashes, arrays.hash_rows(ngrams))
    sums = []
    surprisals = np.zeros(len(ngrams), np.int64)
    for lang_units in units.T:
        surprisals[found] = lang_units[indices]
        sums.append(arrays.segment_sums(surprisals[codes], offsets))
    is_rare = ~found[codes]
    pair_keys = (
        arrays.offsets_to_segment_ids(offsets)[is_rare] * len(ngrams) + codes[is_rare]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    text_indices, ngram_indices = np.divmod(pair_keys, len(ngrams))
    rare_counts = arrays.struct_array(
        {"gram": _code_points_to_strings(ngrams[ngram_indices]), "count": counts}
    )
    return {
        "length": np.diff(offsets),
        "units": _matrix_to_list_array(np.column_stack(sums)),
        "rest": arrays.list_array(
            rare_counts, np.searchsorted(text_indices, np.arange(len(offsets)))
        ),
    }


def _pack_models(
    entries: pa.Table, order: int, languages: tuple[str, ...]
) -> CharacterModels:
    def build_lookup(language: str, is_context: bool) -> SortedHashLookup:
        in_language = pc.equal(entries["lang"], language)
        subset = entries.filter(
            pc.and_(in_language, pc.equal(entries["is_context"], is_context))
        )
        rows = _strings_to_code_points(subset["gram"], order)
        widths = pc.utf8_length(subset["gram"]).to_numpy()
        hashes = np.empty(len(rows), np.uint64)
        for width in range(order + 1):
            hashes[widths == width] = arrays.hash_rows(rows[widths == width, :width])
        return SortedHashLookup.of_sums(hashes, subset["chance"].to_numpy())

    ngram_lookups = tuple(build_lookup(language, False) for language in languages)
    context_lookups = tuple(build_lookup(language, True) for language in languages)
    return CharacterModels(order, languages, ngram_lookups, context_lookups)


def _text_digest() -> Column:
    return unhex(sha2(sanitized_text(), 256))


def _bits_per_symbol(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return units * BIT_UNIT / np.maximum(lengths, 1)[:, None]


def _code_points_to_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(ngrams.view(f"U{ngrams.shape[1]}").ravel().tolist(), pa.string())


def _strings_to_code_points(strings: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert each string to a row of code points, zero-padded to ``width``."""
    return strings.to_numpy().astype(f"U{width}").view(np.uint32).reshape(-1, width)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return arrays.list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _list_array_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)


@cache
def _symbol_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and all else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    letters = np.flatnonzero(np.char.isalpha(code_points.view("U1")))
    table = np.full(len(code_points), SPACE, np.uint32)
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
