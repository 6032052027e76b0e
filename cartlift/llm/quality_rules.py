"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Uses "learn then test" (Angelopoulos et al., 2021). A third of the labelled documents are used to
learn a sequence of increasingly strict candidate cutoffs. The rest form a holdout set, on which
each candidate is tested per stratum with an exact binomial bound.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartlift.llm import arrays
from cartlift.llm.corpus import (
    configure_session,
    quality_labels,
    unique_column_name,
    sanitized_text,
    expand_struct,
)
from cartlift.operators.joins import broadcast_if_small
from cartlift.sources.storage import ScratchDir, materialize

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_capitals long
"""
CERTIFICATES_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "cutoffs": pa.list_(pa.int32()),
        "good": pa.int64(),
        "good_rejected": pa.int64(),
        "bad_rejected": pa.int64(),
        "false_rejection_bound": pa.float64(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A ratio of two metrics, graded from 0 at ``best`` to ``WORST_GRADE`` at ``worst``."""

    numerator: str
    denominator: str
    best: float
    worst: float

    def grade(self) -> Column:
        ratio = coalesce(try_divide(self.numerator, self.denominator), lit(self.best))
        raw_grade = ceil((ratio - self.best) / (self.worst - self.best) * WORST_GRADE)
        return least(greatest(raw_grade, lit(0)), lit(WORST_GRADE)).cast("int")


WORST_GRADE = 100
RULES = {
    "symbols": Rule("n_symbols", "n_words", 0, 1),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0, 1),
    "repeated_words": Rule("n_repeat_words", "n_words", 0, 0.5),
    "capitals": Rule("n_capitals", "word_chars", 0, 1),
    "long_words": Rule("word_chars", "n_words", 5, 25),
    "short_words": Rule("word_chars", "n_words", 5, 1),
}
NO_CUTOFFS = (WORST_GRADE,) * len(RULES)
# Per candidate: the number of bad documents a cutoff must reject to offset one false rejection.
FALSE_REJECTION_COSTS = (1000, 30, 5, 1)


@dataclass(frozen=True)
class Certificate:
    """A stratum's maximum passing grade for each of ``RULES``, with its holdout statistics."""

    cutoffs: tuple[int, ...]
    good: int
    good_rejected: int
    bad_rejected: int
    false_rejection_bound: float


ACCEPT_ALL_CERTIFICATE = Certificate(NO_CUTOFFS, 0, 0, 0, 0.0)


class StoredCertificates(Mapping[str | None, Certificate]):
    """A mapping from stratum to certificate, fetched lazily from ``table``."""

    def __init__(self, table: DataFrame):
        self.table = table

    def __getitem__(self, stratum: str | None) -> Certificate:
        row = self.table.where(col("stratum").eqNullSafe(stratum)).first()
        if row is None:
            raise KeyError(stratum)
        _, cutoffs, *holdout_stats = row
        return Certificate(tuple(cutoffs), *holdout_stats)

    def __iter__(self) -> Iterator[str | None]:
        return (row.stratum for row in self.table.select("stratum").collect())

    def __len__(self) -> int:
        return self.table.count()


@dataclass(frozen=True)
class Thresholds:
    """Certificates keyed by the values of the ``stratum`` column, with ``rest`` as the fallback."""

    stratum: str
    by_stratum: Mapping[str | None, Certificate]
    rest: Certificate = ACCEPT_ALL_CERTIFICATE


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules; all are 0 for a null or empty ``text``.

    ``word_chars`` counts code points in words, ``n_symbols`` characters in ``SYMBOLS`` and
    ``n_capitals`` the letters A-Z. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts words in trigrams that occur more
    than once. Rows are processed independently, without a shuffle.
    """
    configure_session(docs.sparkSession)
    return expand_struct(
        docs, arrays.make_arrow_udf(_measure, METRICS_SCHEMA)(sanitized_text())
    )


def fails_base_rules() -> Column:
    """Flag documents that fail a fixed rule: too few words, or too many in repeated trigrams."""
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def calibrate_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    min_good: int = 100,
    seed: int = 0,
) -> Thresholds:
    """Calibrate cutoffs on all ``compute_text_metrics`` rows with a ``quality`` in ``labels``.

    If the labelled documents are a random sample, then with probability ``confidence``, in all
    strata simultaneously, the cutoffs reject at most ``max_false_rejection`` of the good documents
    that pass the base rules. The significance level is split evenly across strata (Bonferroni).
    Each stratum tests the candidates in a fixed sequence until one fails, then selects the passing
    candidate that maximizes bad rejections minus good rejections. Ties go to the most lenient.

    Each stratum with at least ``min_good`` good holdout documents, including the null stratum, is
    certified on its own documents. Only the base rules apply to other strata. Null and conflicting
    labels are ignored, and rows are deduplicated.
    """
    configure_session(metrics.sparkSession)
    graded = metrics.where(~fails_base_rules()).select(
        "doc_id",
        col(stratum).cast("string").alias("stratum"),
        _rule_grades().alias("grades"),
    )
    is_train = pmod(xxhash64(lit(seed), "doc_id"), 3) == 0
    with ScratchDir(metrics.sparkSession) as scratch:
        labelled = scratch.materialize(
            graded.join(quality_labels(labels), "doc_id").distinct()
        )
        candidates = _propose_candidate_cutoffs(labelled.where(is_train))
        holdout_counts = scratch.materialize(
            _count_holdout_rejections(labelled.where(~is_train), candidates, min_good)
        )
        # The Bonferroni correction always reserves one share for the null stratum.
        alpha = (1 - confidence) / (
            holdout_counts.where(col("stratum").isNotNull()).count() + 1
        )
        certificates = materialize(
            _certify_strata(holdout_counts, candidates, max_false_rejection, alpha)
        )
    return Thresholds(stratum, StoredCertificates(certificates))


def apply_rules(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` (failed rule names) and ``kept`` (passed all rules).

    Cutoffs are inclusive. A stratum without a certificate falls back to ``thresholds.rest``.
    """
    join_key = unique_column_name(metrics, "certified")
    cutoffs_col = unique_column_name(metrics, "cutoffs")
    cutoff_table = _cutoff_table(metrics.sparkSession, thresholds.by_stratum).toDF(
        join_key, cutoffs_col
    )
    same_stratum = col(thresholds.stratum).cast("string").eqNullSafe(col(join_key))
    joined = metrics.join(broadcast_if_small(cutoff_table), same_stratum, "left")
    cutoffs = coalesce(cutoffs_col, lit(list(thresholds.rest.cutoffs)))
    violations = [
        when(rule.grade() > cutoffs[index], name)
        for index, (name, rule) in enumerate(RULES.items())
    ]
    result_cols = {
        "base_failed": fails_base_rules(),
        "broken_rules": array_compact(array(*violations)),
    }
    passes_rules = ~col("base_failed") & (size("broken_rules") == 0)
    return (
        joined.withColumns(result_cols)
        .withColumn("kept", passes_rules)
        .drop(join_key, cutoffs_col)
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound: the rate where P(X <= events) = ``alpha``."""
    if events >= trials:
        return 1.0
    counts = np.arange(events + 1)
    log_binom_coeffs = np.concatenate(
        [[0], np.cumsum(np.log((trials - counts[:-1]) / counts[1:]))]
    )
    low, high = events / trials, 1.0
    for _ in range(45):
        rate = (low + high) / 2
        log_pmf = (
            log_binom_coeffs
            + counts * np.log(rate)
            + (trials - counts) * np.log1p(-rate)
        )
        low, high = (rate, high) if np.exp(log_pmf).sum() > alpha else (low, rate)
    return high


def _measure(texts: pa.Array) -> dict:
    batch = arrays.SplitTexts(texts)
    repeated_words = batch.repeated_words(batch.text_words, REPEAT_WINDOW)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(mask, batch.text_bytes)

    return {
        "n_words": np.diff(batch.text_words),
        "word_chars": count_per_text(
            batch.in_word & arrays.is_utf8_start_byte(batch.data)
        ),
        "n_symbols": count_per_text(arrays.is_any_of(batch.data, SYMBOLS)),
        "n_dup_lines": arrays.segment_sums(batch.repeated_lines(), batch.text_lines),
        "n_repeat_words": arrays.segment_sums(repeated_words, batch.text_words),
        "n_lines": arrays.segment_sums(np.diff(batch.line_words) > 0, batch.text_lines),
        "n_capitals": count_per_text(arrays.is_between(batch.data, "A", "Z")),
    }


def _rule_grades() -> Column:
    return array(*(rule.grade() for rule in RULES.values()))


def _propose_candidate_cutoffs(labelled: DataFrame) -> list[tuple[int, ...]]:
    """For each of ``FALSE_REJECTION_COSTS``, find the per-rule cutoffs that maximize net gain."""
    graded = labelled.select("good", posexplode("grades").alias("rule", "grade"))
    counts = np.zeros((2, len(RULES), WORST_GRADE + 1), np.int64)
    for is_good, rule, grade, count in (
        graded.groupBy("good", "rule", "grade").count().collect()
    ):
        counts[int(is_good), rule, grade] = count
    bad_above, good_above = counts.sum(2, keepdims=True) - counts.cumsum(2)

    def select_cutoff(gains: np.ndarray) -> int:
        best_cutoffs = np.flatnonzero(gains == gains.max())
        return best_cutoffs[len(best_cutoffs) // 2] if gains.max() > 0 else WORST_GRADE

    candidates = [
        list(map(select_cutoff, bad_above - cost * good_above))
        for cost in FALSE_REJECTION_COSTS
    ]
    return [tuple(cutoffs) for cutoffs in np.minimum.accumulate(candidates).tolist()]


def _count_holdout_rejections(
    holdout: DataFrame, candidates: Sequence[tuple[int, ...]], min_good: int
) -> DataFrame:
    """Count good and bad documents per stratum: totals first, then rejections per candidate.

    Strata with fewer than ``min_good`` good documents are dropped.
    """
    reject_conditions = [
        array_contains(zip_with("grades", lit(list(cutoffs)), lambda a, b: a > b), True)
        for cutoffs in candidates
    ]
    is_good = col("good")
    pairs = [
        array(count_if(is_good & x), count_if(~is_good & x))
        for x in [lit(True), *reject_conditions]
    ]
    counts = array(*pairs).alias("tally")
    n_good = col("tally")[0][0]
    return holdout.groupBy("stratum").agg(counts).where(n_good >= min_good)


def _cutoff_table(
    spark: SparkSession, by_stratum: Mapping[str | None, Certificate]
) -> DataFrame:
    if isinstance(by_stratum, StoredCertificates):
        return by_stratum.table.select("stratum", "cutoffs")
    rows = [
        (name, list(certificate.cutoffs)) for name, certificate in by_stratum.items()
    ]
    return spark.createDataFrame(rows, "stratum string, cutoffs array<int>")


def _certify_strata(
    holdout_counts: DataFrame,
    candidates: Sequence[tuple[int, ...]],
    max_false_rejection: float,
    alpha: float,
) -> DataFrame:
    def certify_row(stratum: str | None, tally: list[list[int]]) -> dict:
        return {
            "stratum": stratum,
            **asdict(_certify_stratum(candidates, tally, max_false_rejection, alpha)),
        }

    def certify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [certify_row(**row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, CERTIFICATES_SCHEMA)

    return holdout_counts.mapInArrow(
        certify_batches, from_arrow_schema(CERTIFICATES_SCHEMA)
    )


def _certify_stratum(
    candidates: Sequence[tuple[int, ...]],
    counts: Sequence,
    max_false_rejection: float,
    alpha: float,
) -> Certificate:
    (n_good, _), *rejection_counts = counts
    passed = [Certificate(NO_CUTOFFS, n_good, 0, 0, 0.0)]
    for cutoffs, (good_rejected, bad_rejected) in zip(
        candidates, rejection_counts, strict=True
    ):
        bound = binomial_upper_bound(good_rejected, n_good, alpha)
        if bound > max_false_rejection:
            break
        passed.append(Certificate(cutoffs, n_good, good_rejected, bad_rejected, bound))
    return max(
        passed,
        key=lambda certificate: certificate.bad_rejected - certificate.good_rejected,
    )
