"""Language identification by lowest cross-entropy under per-language character n-gram models."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    count,
    crc32,
    element_at,
    exp,
    lit,
    median,
    percentile,
    sqrt,
    transform,
    xxhash64,
)

from cartlift.llm import arrays
from cartlift.llm.corpus import configure_session, sanitized_text
from cartlift.llm.kneser_ney import Models, count_ngrams, estimate_models, with_scores
from cartlift.session import run_concurrently
from cartlift.sources.storage import ScratchDir

UNDETERMINED = "und"
CALIBRATION_MODULUS = 10
# Text length, in symbols, at which sampling noise affects cross-entropy about as much as topic.
SHORT_TEXT_LENGTH = 100
# Cap, in bits, on extrapolating the rejection threshold. Tiny samples cannot estimate the tail.
MAX_EXTRAPOLATION = 1.5
INVERSE_TEMPERATURE_GRID = tuple(2 ** (step / 2) for step in range(-4, 7))


@dataclass(frozen=True)
class Calibration:
    """Calibration parameters estimated on held-out labelled texts.

    ``usual_bits`` is each language's mean cross-entropy, and ``max_excess`` is how far a long text
    may exceed it. ``sharpness`` is the inverse temperature of the softmax over languages.
    """

    usual_bits: dict[str, float]
    max_excess: float
    sharpness: float


@dataclass(frozen=True)
class LanguageIdentifier:
    models: Models
    calibration: Calibration


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_broadcast: int = 1_000_000,
    false_rejection: float = 0.001,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every document that has a ``lang`` and at least one letter.

    Models trained on 90% of the texts score the held-out 10%. Those scores calibrate the
    probabilities and a cross-entropy threshold with a false rejection rate of ``false_rejection``.
    The final models use all texts, without n-gram pruning. At most ``max_broadcast`` model
    parameters are broadcast; the rest are joined.

    Duplicate texts share a fold. Every copy is used for training, but at most one for calibration.
    With fewer than ``1 / false_rejection`` calibration texts, the threshold is extrapolated from
    the worst-scoring ones by at most ``MAX_EXTRAPOLATION`` bits. With none, there is no threshold.
    """
    if order < 2:
        raise ValueError("Kneser-Ney models need an order of at least 2")
    if not 0 < false_rejection < 1:
        raise ValueError("false_rejection must lie between 0 and 1")
    spark = docs.sparkSession
    configure_session(spark)
    with ScratchDir(spark) as scratch:
        labelled = _assign_folds(docs, scratch)
        counts = scratch.materialize(count_ngrams(labelled, order))
        train_counts = counts.filter(col("fold") != 0)
        calibration_models, final_models = run_concurrently(
            spark,
            lambda: estimate_models(
                train_counts, order, max_broadcast, scratch.materialize
            ),
            lambda: estimate_models(counts, order, max_broadcast),
        )
        holdout = labelled.filter(
            (col("fold") == 0) & col("lang").isin(list(calibration_models.languages))
        )
        scored = scratch.materialize(_score_distinct_texts(holdout, calibration_models))
        calibration = _calibrate(scored, calibration_models.languages, false_rejection)
    return LanguageIdentifier(final_models, calibration)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy``, and ``rejected``.

    A text is rejected if its lowest cross-entropy exceeds the calibrated threshold, which is looser
    for short texts, or if its score is below ``min_score``. ``lang_pred`` still holds the best
    language, with ties broken by name. Null texts and texts without letters are rejected as ``und``
    with a score of 0 and a null cross-entropy, as is every text if no languages were trained.

    The result depends only on the text. All rows are preserved, and there is no shuffle unless the
    models are too large to broadcast.
    """
    configure_session(docs.sparkSession)
    languages = identifier.models.languages
    calibration = identifier.calibration

    def predict(bits: np.ndarray, lengths: np.ndarray) -> dict:
        return _predict_languages(bits, lengths, languages, calibration, min_score)

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_scores(docs, identifier.models, predict, schema)


def _predict_languages(
    bits: np.ndarray,
    lengths: np.ndarray,
    languages: tuple[str, ...],
    calibration: Calibration,
    min_score: float,
) -> dict:
    is_scorable = (lengths > 0) & bool(languages)
    # Append a sentinel column for ``und``, which is the minimum only for unscorable texts.
    bits = np.column_stack([bits, np.where(is_scorable, np.inf, -1.0)])
    best_idx, min_bits = bits.argmin(1), bits.min(1)

    logit_scale = calibration.sharpness * np.sqrt(lengths)
    score = is_scorable / np.exp((min_bits[:, None] - bits) * logit_scale[:, None]).sum(
        1
    )
    fallback = max(calibration.usual_bits.values(), default=np.inf)
    mean_bits = np.array(
        [calibration.usual_bits.get(lang, fallback) for lang in languages] + [0.0]
    )
    excess = (min_bits - mean_bits[best_idx]) / np.sqrt(
        1 + SHORT_TEXT_LENGTH / np.maximum(lengths, 1)
    )
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_idx),
        "score": score,
        "cross_entropy": pa.array(min_bits, mask=~is_scorable),
        "rejected": ~is_scorable
        | (excess > calibration.max_excess)
        | (score < min_score),
    }


def _assign_folds(docs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Assign each labelled ``text`` a ``fold``: 0 for calibration, 1 for training.

    Texts with more duplicates than their language's median are never held out. The duplicates bias
    the final models towards them, so a threshold from models without that bias would be too strict.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    is_candidate = crc32(sanitized_text()) % CALIBRATION_MODULUS == 0
    candidates = scratch.materialize(
        labelled.filter(is_candidate).withColumn("key", xxhash64("text"))
    )
    text_counts = candidates.groupBy("lang", "key").count()
    median_counts = text_counts.groupBy("lang").agg(median("count").alias("usual"))
    frequent = text_counts.join(broadcast(median_counts), "lang").filter(
        col("count") > col("usual")
    )
    flagged = candidates.join(scratch.materialize(frequent), ["lang", "key"], "left")
    folds = flagged.select(
        "lang", "text", col("count").isNotNull().cast("int").alias("fold")
    )
    return folds.unionByName(labelled.filter(~is_candidate).withColumn("fold", lit(1)))


def _score_distinct_texts(docs: DataFrame, models: Models) -> DataFrame:
    """Return distinct ``lang``, ``length`` and per-language ``bits`` for texts with letters."""

    def to_fields(bits: np.ndarray, lengths: np.ndarray) -> dict:
        offsets = np.arange(len(bits) + 1) * bits.shape[1]
        return {"length": lengths, "bits": arrays.list_array(bits.ravel(), offsets)}

    scored = with_scores(docs, models, to_fields, "length long, bits array<double>")
    return scored.filter(col("length") > 0).select("lang", "length", "bits").distinct()


def _calibrate(
    scored: DataFrame, languages: tuple[str, ...], false_rejection: float
) -> Calibration:
    lang_names = lit(list(languages)).cast("array<string>")
    lang_position = array_position(lang_names, col("lang")).cast("int")
    label_bits = element_at("bits", lang_position)
    length = col("length")
    means = scored.groupBy("lang").agg(
        F.round(F.sum(label_bits * length) / F.sum(length), 6)
    )
    mean_bits_by_lang = dict(means.collect())
    if not mean_bits_by_lang:
        return Calibration({}, math.inf, 1.0)

    def mean_squared_error(inverse_temperature: float) -> Column:
        logit_scale = inverse_temperature * sqrt(length)
        odds = transform("bits", lambda bits: exp((label_bits - bits) * logit_scale))
        label_prob = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
        return F.round(avg((1 - label_prob) ** 2), 9)

    mean_bits = element_at(
        lit([mean_bits_by_lang.get(lang, 0.0) for lang in languages]), lang_position
    )
    # Round so that the exact percentile only has to count a few thousand distinct values.
    excess = F.round(
        (array_min("bits") - mean_bits) / sqrt(1 + SHORT_TEXT_LENGTH / length), 2
    )
    threshold = _upper_quantile(scored.select(excess.alias("value")), false_rejection)
    errors = scored.agg(*map(mean_squared_error, INVERSE_TEMPERATURE_GRID)).first()
    return Calibration(
        mean_bits_by_lang, threshold, INVERSE_TEMPERATURE_GRID[np.argmin(errors)]
    )


def _upper_quantile(sample: DataFrame, tail_prob: float) -> float:
    """Estimate the ``value`` that a new observation exceeds with probability ``tail_prob``.

    A new observation exceeds the maximum of n samples with probability about 1/n, so smaller tail
    probabilities require extrapolation. This fits an exponential tail to the largest values,
    accounting for the uncertainty in its scale.
    """
    value = col("value")
    sample_size, min_value, quantile = sample.agg(
        count(value), F.min(value), percentile(value, 1 - tail_prob)
    ).first()
    if sample_size * tail_prob >= 1:
        return quantile
    top_rows = sample.orderBy(value.desc()).take(math.isqrt(sample_size) + 1)
    *tail, tail_start = (row.value for row in top_rows)
    # Fall back to the sample range if rounding has made the largest values equal.
    spread = sum(x - tail_start for x in tail) or tail_start - min_value
    extrapolation = (
        spread * ((sample_size * tail_prob) ** (-1 / len(tail)) - 1)
        if spread
        else math.inf
    )
    return quantile + min(extrapolation, MAX_EXTRAPOLATION)
