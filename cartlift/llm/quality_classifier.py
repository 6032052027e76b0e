"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from cartlift.llm import arrays
from cartlift.llm.corpus import (
    configure_session,
    quality_labels,
    sanitized_text,
    expand_struct,
)
from cartlift.llm.line_crf import LineSequences, LineCrf

# Bin edges used to discretize each line feature.
FEATURE_BIN_EDGES = {
    "bytes": (2, 16, 40, 80, 200, 500, 2000),
    "letter_share": (0.3, 0.5, 0.65, 0.75, 0.85, 0.9, 0.95),
    "capital_share": (0.001, 0.03, 0.08, 0.15, 0.3, 0.5, 0.8),
    "digit_share": (0.001, 0.02, 0.1, 0.3, 0.6),
    "punctuation_per_word": (0.001, 0.05, 0.1, 0.2, 0.4, 0.8),
    "symbols_per_word": (0.001, 0.05, 0.15, 0.3, 0.45, 1, 1.8),
    "word_length": (2, 3.5, 4.5, 5.5, 7, 9, 14),
    "stutter_share": (0.001, 0.03, 0.08, 0.15, 0.3, 0.45, 0.7),
    "repeat_share": (0.001, 0.1, 0.25, 0.5, 0.75, 0.95),
    "ends_sentence": (1,),
    "repeats_line": (1,),
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
    iterations: int = 150,
    seed: int = 0,
) -> LineCrf:
    """Fit a line-level CRF on document ``text`` and the ``quality`` (0 or 1) in ``labels``.

    Line labels are inferred from document labels. All lines of a good document are good. In a bad
    document, the longest lines that together cover half the text are bad; the rest are unlabelled.

    Training uses a reproducible random sample of whole documents, capped at ``max_documents`` and
    ``max_lines`` total lines. Null and conflicting labels are ignored, and documents are
    deduplicated by ``doc_id``. With no labels, the model predicts 0.5 for every line.
    """
    configure_session(docs.sparkSession)
    sample_order = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    matched_labels = quality_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(*sample_order).limit(max_documents)
    )

    featurize_udf = arrays.make_arrow_udf(
        _describe_lines, "levels binary, lengths array<long>"
    )
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    featurized = labelled_docs.select(
        "doc_id", "good", featurize_udf(sanitized_text()).alias("lines")
    )
    deduplicated = featurized.groupBy("doc_id", "good").agg(
        F.max("lines").alias("lines")
    )
    n_lines = size("lines.lengths")
    cumulative_lines = F.sum(n_lines).over(Window.orderBy(*sample_order))
    with_totals = deduplicated.filter(n_lines <= max_lines).withColumn(
        "lines_so_far", cumulative_lines
    )
    sample = (
        with_totals.filter(col("lines_so_far") <= max_lines)
        .select("good", "lines.*")
        .toArrow()
    )

    feature_bins = np.frombuffer(b"".join(sample["levels"].to_pylist()), np.uint8)
    lengths = sample["lengths"].combine_chunks()
    offsets = arrays.sizes_to_offsets(pc.list_value_length(lengths).to_numpy())
    allowed_labels = _allowed_labels(
        sample["good"].to_numpy(), lengths.flatten().to_numpy(), offsets
    )
    sequences = LineSequences(feature_bins.reshape(-1, len(FEATURE_BIN_EDGES)), offsets)
    return LineCrf.fit(sequences, allowed_labels, penalty, iterations)


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Add ``line_scores``, the probability that each line is good, and the document ``score``.

    ``score`` is the length-weighted mean of the line scores, with lines split on line feeds. Scores
    depend only on the text, so identical texts get identical scores. A text that is null or has no
    words scores 0. All rows are preserved, and no shuffle is needed.
    """
    configure_session(docs.sparkSession)

    def score_lines(texts: pa.Array) -> dict:
        batch = arrays.SplitTexts(texts)
        lengths = _line_lengths(batch)
        offsets = batch.text_lines
        line_scores = model.good_marginals(
            LineSequences(_bin_line_features(batch), offsets)
        )
        doc_scores = arrays.segment_sums(
            line_scores * lengths, offsets
        ) / arrays.segment_sums(lengths, offsets)
        return {
            "score": np.where(np.diff(batch.text_words) > 0, doc_scores.round(9), 0.0),
            "line_scores": arrays.list_array(line_scores.round(9), offsets),
        }

    score_udf = arrays.make_arrow_udf(
        score_lines, "score double, line_scores array<double>"
    )
    return expand_struct(docs, score_udf(sanitized_text()))


def _describe_lines(texts: pa.Array) -> dict:
    batch = arrays.SplitTexts(texts)
    feature_bins = _bin_line_features(batch)
    return {
        "levels": arrays.binary_array(
            feature_bins.ravel(), batch.text_lines * feature_bins.shape[1]
        ),
        "lengths": arrays.list_array(_line_lengths(batch), batch.text_lines),
    }


def _line_lengths(batch: arrays.SplitTexts) -> np.ndarray:
    """Return the length of each line in code points, including its line feed."""
    return arrays.segment_sums(arrays.is_utf8_start_byte(batch.data), batch.line_bytes)


def _bin_line_features(batch: arrays.SplitTexts) -> np.ndarray:
    features = _line_features(batch)
    feature_bins = [
        1 + np.digitize(features[name], edges)
        for name, edges in FEATURE_BIN_EDGES.items()
    ]
    return np.column_stack(feature_bins).astype(np.uint8)


def _line_features(batch: arrays.SplitTexts) -> dict[str, np.ndarray]:
    data, line_words = batch.data, batch.line_words

    def count_per_line(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(mask, batch.line_bytes)

    n_word_bytes = count_per_line(batch.in_word)
    n_words = np.diff(line_words)
    n_capitals = count_per_line(arrays.is_between(data, "A", "Z"))
    n_letters = n_capitals + count_per_line(
        arrays.is_between(data, "a", "z") | (data > 0x7F)
    )
    n_digits = count_per_line(arrays.is_between(data, "0", "9"))
    n_punctuation = count_per_line(arrays.is_any_of(data, ".,;:?'\"()-"))

    same_line = np.diff(arrays.offsets_to_segment_ids(line_words), prepend=-1) == 0
    is_consecutive_repeat = same_line & (np.diff(batch.word_codes, prepend=-1) == 0)
    in_repeated_bigram = batch.repeated_words(line_words, 2)
    last_bytes = np.zeros(len(n_words), np.uint8)
    last_bytes[n_words > 0] = data[batch.word_ends[line_words[1:][n_words > 0] - 1] - 1]

    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(n_word_bytes, 1)
    return {
        "bytes": np.diff(batch.line_bytes),
        "letter_share": n_letters * per_byte,
        "capital_share": n_capitals / np.maximum(n_letters, 1),
        "digit_share": n_digits * per_byte,
        "punctuation_per_word": n_punctuation * per_word,
        "symbols_per_word": (n_word_bytes - n_letters - n_digits - n_punctuation)
        * per_word,
        "word_length": n_word_bytes * per_word,
        "stutter_share": arrays.segment_sums(is_consecutive_repeat, line_words)
        * per_word,
        "repeat_share": arrays.segment_sums(in_repeated_bigram, line_words) * per_word,
        "ends_sentence": arrays.is_any_of(last_bytes, ".?"),
        "repeats_line": batch.repeated_lines(),
    }


def _allowed_labels(
    is_good: np.ndarray, lengths: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a ``[label, line]`` mask of the labels each line may take, given its document label."""
    doc_indices = arrays.offsets_to_segment_ids(offsets)
    longest_first = np.lexsort([-lengths, doc_indices])
    cumulative_lengths = arrays.sizes_to_offsets(lengths[longest_first])
    chars_in_longer_lines = np.empty(len(lengths), np.int64)
    chars_in_longer_lines[longest_first] = (
        cumulative_lengths[:-1] - cumulative_lengths[offsets[doc_indices]]
    )
    is_short_line = (
        2 * chars_in_longer_lines >= arrays.segment_sums(lengths, offsets)[doc_indices]
    )
    return np.stack([is_good[doc_indices] | is_short_line, ~is_good[doc_indices]])
