"""Traffic and latency metrics computed from the recommendation service's request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    window,
)

from cartlift.functions.numbers import is_finite, zero_if_null, sum_where

# The service's endpoints.
BLENDED_ENDPOINT = "/recommendations"
OFFLINE_ENDPOINT = "/recommendations_offline"
ONLINE_ENDPOINT = "/recommendations_online"

# Upper bounds of the latency histogram buckets, in seconds.
LATENCY_BOUNDS = (0.1, 0.5, 1.0, 3.0, 5.0, 10.0)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def filter_timed_requests(log: DataFrame) -> DataFrame:
    """Keep the requests the service times: blended endpoint calls with a finite latency."""
    return log.filter(
        (col("endpoint") == BLENDED_ENDPOINT) & is_finite(col("latency_s"))
    )


def request_rate(log: DataFrame, slide: str = "1 minute") -> DataFrame:
    """Count requests per endpoint in one-minute sliding windows. Supports streaming."""
    windowed = log.groupBy(window("ts", "1 minute", slide), "endpoint")
    return windowed.agg(F.count("*").alias("requests")).select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "endpoint",
        "requests",
    )


def latency_histogram(
    log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative histogram of timed requests, with inclusive bounds and ``+Inf``."""
    counts = [_count_within_latency(bound).alias(str(float(bound))) for bound in bounds]
    buckets = filter_timed_requests(log).agg(*counts, F.count("*").alias("+Inf"))
    return buckets.unpivot([], None, "upper_bound", "requests")


def mean_latency(log: DataFrame) -> DataFrame:
    """Compute the count, total latency and mean latency of timed requests."""
    return filter_timed_requests(log).agg(
        F.count("*").alias("requests"),
        zero_if_null(F.sum("latency_s")).alias("latency_sum_s"),
        avg("latency_s").alias("mean_latency_s"),
    )


def latency_by_minute(
    log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute mean latency and bucket counts (e.g. ``le_0_5``) per minute. Supports streaming."""
    buckets = {
        f"le_{bound:g}".replace(".", "_"): _count_within_latency(bound)
        for bound in bounds
    }
    windowed = filter_timed_requests(log).groupBy(window("ts", "1 minute"))
    return windowed.agg(
        F.count("*").alias("requests"),
        avg("latency_s").alias("mean_latency_s"),
        *(count.alias(name) for name, count in buckets.items()),
    ).select(
        col("window.start").alias("window_start"),
        "requests",
        "mean_latency_s",
        *buckets,
    )


def latency_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Approximate latency quantiles per endpoint using mergeable, bounded-size sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = (
        log.filter(is_finite(col("latency_s")))
        .groupBy("endpoint")
        .agg(
            F.count("*").alias("requests"),
            percentile_approx("latency_s", probabilities, QUANTILE_ACCURACY).alias(
                "latency_s"
            ),
            lit(list(percentiles)).alias("percent"),
        )
    )
    exploded = summaries.select(
        "endpoint", "requests", inline(arrays_zip("percent", "latency_s"))
    )
    return exploded.select("endpoint", "percent", "requests", "latency_s")


def recs_source_counts(log: DataFrame, scores: DataFrame) -> DataFrame:
    """Count requests served a ``personal`` list and those that fell back to the ``default``."""
    uses_stored_list = col("endpoint").isin(BLENDED_ENDPOINT, OFFLINE_ENDPOINT)
    requests = (
        log.filter(uses_stored_list & isnotnull("user_id")).groupBy("user_id").count()
    )
    scored_users = scores.select("user_id", lit(True).alias("scored")).distinct()
    totals = requests.join(scored_users, "user_id", "left").agg(
        sum_where(isnotnull("scored"), col("count")).alias("personal"),
        sum_where(isnull("scored"), col("count")).alias("default"),
    )
    return totals.unpivot([], None, "source", "requests")


def _count_within_latency(seconds: float) -> Column:
    return count_if(col("latency_s") <= seconds)
