"""Encode sparse 64-bit ids as dense 32-bit codes, stored as ``dictionary, value, code`` rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartlift.functions.numbers import checked_cast_to_int
from cartlift.operators.joins import join_skewed, union_labelled
from cartlift.operators.ordering import add_range_partitioned_total
from cartlift.sources import schemas
from cartlift.sources.storage import TableStore, materialize

ID_COLUMNS = ("user_id", "item_id", "categoryid", "parentid")


def build_dictionaries(**sources: DataFrame) -> DataFrame:
    """Build one dictionary per keyword argument, from the column of that name in its DataFrame.

    A code is the value's zero-based index among the distinct values in numeric order.
    """
    value_dfs = {
        name: df.select(col(name).alias("value")) for name, df in sources.items()
    }
    distinct_values = materialize(
        union_labelled("dictionary", value_dfs).dropna().distinct()
    )
    numbered = add_range_partitioned_total(
        distinct_values, "dictionary", ["value"], "code"
    )
    return numbered.withColumn("code", checked_cast_to_int(col("code") - 1))


def id_dictionaries(
    features: DataFrame, history: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Build dictionaries for users and categories in ``features`` and items in property history.

    If the feature table's distinct ``items`` are provided, categories are read from them instead.
    """
    categories = features if items is None else items
    return build_dictionaries(
        user_id=features, item_id=history, categoryid=categories, parentid=categories
    )


def write_dictionaries(store: TableStore, dictionaries: DataFrame) -> DataFrame:
    """Write one partition per dictionary so that joins are planned using each one's own size."""
    return store.write_parquet("dictionaries", dictionaries, partition_by="dictionary")


def read_dictionaries(store: TableStore) -> DataFrame:
    """Read the dictionaries written by ``write_dictionaries``."""
    dictionaries = store.read_parquet("dictionaries", schemas.DICTIONARIES)
    return dictionaries.select(schemas.DICTIONARIES.fieldNames())


def encode_ids(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add ``<column>_enc`` for each column; values missing from the dictionary map to null."""
    for column in columns:
        df = join_skewed(df, _dictionary_entries(dictionaries, column), column, "left")
    return df


def decode_ids(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Restore each column from ``<column>_enc``; codes missing from the dictionary map to null."""
    for column in columns:
        df = join_skewed(
            df, _dictionary_entries(dictionaries, column), f"{column}_enc", "left"
        )
    return df


def _dictionary_entries(dictionaries: DataFrame, name: str) -> DataFrame:
    entries = dictionaries.filter(col("dictionary") == name)
    return entries.select("value", "code").toDF(name, f"{name}_enc")
