"""Reports on the request log of the recommendation service."""

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import monitoring
from cartlift.sources.shop import ShopDataset


def requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and endpoint."""
    return monitoring.request_rate(ShopDataset(spark, data_dir).requests()).drop(
        "window_end"
    )


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blended recommendation requests served within each latency bound."""
    return monitoring.latency_histogram(ShopDataset(spark, data_dir).requests())


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latency of blended recommendation requests."""
    return monitoring.mean_latency(ShopDataset(spark, data_dir).requests())


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency per endpoint."""
    return monitoring.latency_quantiles(ShopDataset(spark, data_dir).requests())


def recs_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by recommendation source: personalized list or popular list."""
    shop = ShopDataset(spark, data_dir)
    return monitoring.recs_source_counts(shop.requests(), shop.scores())
