"""Ranking and calibration metrics for probabilities (``score``) against a 0/1 ``target``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from cartlift.functions.numbers import sum_where
from cartlift.operators.ordering import add_range_partitioned_total
from cartlift.sources.storage import materialize

NUM_BINS = 10
PROBABILITY_EPSILON = 1e-15


def score_quality(
    predictions: DataFrame, min_auc: float = 0.6, min_rows: int = 300
) -> DataFrame:
    """Return one row for each of ten equal-width score bins, with the overall metrics on each.

    ``auc`` is exact, with ties counted as 0.5. ``calibration_error`` is the event-weighted mean
    absolute difference between each bin's mean score and cart rate. ``accepted`` indicates
    whether ``min_auc`` is reached, and is null unless both classes have at least ``min_rows`` rows.
    """
    score = col("score")
    event_count = col("events")
    positives = col("carts")
    negatives = event_count - positives
    score_counts = predictions.groupBy(score).agg(
        count("*").alias("events"), F.sum("target").alias("carts")
    )
    materialized_counts = materialize(score_counts.withColumn("all", lit(0)))
    cumulative_counts = add_range_partitioned_total(
        materialized_counts, "all", ["score"], "others_so_far", negatives
    )

    def log_loss(probability: Column) -> Column:
        return -ln(greatest(probability, lit(PROBABILITY_EPSILON)))

    def summarize_bin(bin_index: int) -> Column:
        def sum_in_bin(value: Column) -> Column:
            return sum_where(
                least(floor(score * NUM_BINS), lit(NUM_BINS - 1)) == bin_index, value
            )

        return struct(
            lit(bin_index).alias("bin"),
            sum_in_bin(event_count).alias("events"),
            sum_in_bin(positives).alias("carts"),
            try_divide(sum_in_bin(score * event_count), sum_in_bin(event_count)).alias(
                "mean_score"
            ),
            try_divide(sum_in_bin(positives), sum_in_bin(event_count)).alias(
                "cart_rate"
            ),
        )

    def add_bin_error(acc: Column, bin_stats: Column) -> Column:
        weighted_error = bin_stats["events"] * F.abs(
            bin_stats["mean_score"] - bin_stats["cart_rate"]
        )
        return acc + coalesce(weighted_error, lit(0.0))

    bins = array(*map(summarize_bin, range(NUM_BINS)))
    total_events = sum_where(lit(True), event_count)
    total_positives = sum_where(lit(True), positives)
    mann_whitney_u = F.sum(positives * (col("others_so_far") - negatives / 2))
    auc = try_divide(
        mann_whitney_u,
        total_positives.cast("double") * (total_events - total_positives),
    )
    total_loss = F.sum(positives * log_loss(score) + negatives * log_loss(1 - score))
    has_min_rows = least(total_positives, total_events - total_positives) >= min_rows
    summary = cumulative_counts.agg(
        bins.alias("bins"),
        total_events.alias("holdout_events"),
        total_positives.alias("holdout_carts"),
        auc.alias("auc"),
        try_divide(total_loss, total_events).alias("log_loss"),
        try_divide(aggregate(bins, lit(0.0), add_bin_error), total_events).alias(
            "calibration_error"
        ),
        when(has_min_rows, auc >= min_auc).alias("accepted"),
    )
    return summary.select(inline("bins"), *summary.columns[1:])
