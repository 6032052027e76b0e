"""Corpus table access and shared helpers for the text operators."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    transform,
)

import cartlift
from cartlift.session import enable_skew_handling
from cartlift.sources.storage import TableStore

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``data_dir``."""
    return spark.read.parquet(TableStore(spark, data_dir).path_of(f"{name}.parquet"))


def configure_session(spark: SparkSession) -> None:
    """Enable skew handling, cap the Arrow batch size and add this package to local workers' path.

    The cap limits how much text a Python worker holds in memory. User-provided settings are
    preserved. On a cluster, distribute the package with ``--py-files``.
    """
    enable_skew_handling(spark)
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    root = str(Path(cartlift.__file__).parent.parent)
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the deterministic 25% holdout set for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def deduplicate_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the maximum value per non-null key. Values are shuffled only if keys are not unique."""
    pairs = df.select(col(key_col).cast("long"), value_col).filter(
        col(key_col).isNotNull()
    )
    if pairs.groupBy(key_col).count().filter(col("count") > 1).isEmpty():
        return pairs
    return pairs.groupBy(key_col).agg(F.max(value_col).alias(value_col))


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good`` for documents whose valid (0/1) ``quality`` labels agree."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    consistent_labels = mean_labels.filter(col("quality").isin(0, 1))
    return consistent_labels.select("doc_id", (col("quality") == 1).alias("good"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.fieldNames()
    return with_struct.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]
