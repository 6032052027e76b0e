"""Spark session setup, configuration and parallelism helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Let AQE split join partitions skewed by hot user or item keys, even if it adds a shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    # The jobs run many short queries; these two settings substantially reduce their planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Caps partition growth in ``repartition_if_needed``, so small inputs do not produce many files.
MAX_REPARTITION_FACTOR = 8


def get_session(
    name: str = "cartlift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(map=SESSION_DEFAULTS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    enable_skew_handling(spark)
    return spark


def enable_skew_handling(spark: SparkSession) -> None:
    """Apply ``SKEW_SETTINGS`` without overriding explicitly configured values."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings that deletes shuffle files after each query.

    Spark otherwise keeps them until JVM garbage collection, so a loop of queries may fill the disk
    first. Jobs running in the original session are not affected.
    """
    cleanup_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cleanup_session.conf.getAll.items():
        cleanup_session.conf.set(key, value)
    cleanup_session.conf.set(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )
    return cleanup_session


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of concurrent task slots, based on Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has too few partitions to fill half of the task slots.

    Useful before expensive per-row work, such as writing, when the input file is not splittable.
    """
    num_partitions = df.rdd.getNumPartitions()
    task_slots = get_task_slots(df.sparkSession)
    return (
        df.repartition(min(task_slots, MAX_REPARTITION_FACTOR * num_partitions))
        if 0 < 2 * num_partitions < task_slots
        else df
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    All jobs finish before the first exception is raised, so no writes are still in progress
    when the caller retries.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
