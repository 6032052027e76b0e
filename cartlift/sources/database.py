"""Parallel JDBC reads from the shop's relational database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlift.sources import schemas

# Default table names for the event log, the property history and the category tree.
TABLES = ("events", "items", "category_tree")
OPTION_PREFIX = "spark.cartlift.jdbc."


@dataclass(frozen=True)
class ShopDatabase:
    """JDBC reader for the three source ``tables``.

    The database must support ANSI-quoted identifiers, as PostgreSQL does. ``options`` and session
    settings prefixed with ``OPTION_PREFIX`` are passed to Spark's JDBC reader, so credentials can
    stay in a properties file. Each table is read in ``connections`` partitions.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    tables: Sequence[str] = TABLES

    def events(self) -> DataFrame:
        """Read the raw view, cart and purchase events."""
        return self.read(self.tables[0], schemas.RAW_EVENTS, "timestamp")

    def properties(self) -> DataFrame:
        """Read the raw item property history."""
        return self.read(self.tables[1], schemas.RAW_PROPERTIES, "timestamp")

    def category_tree(self) -> DataFrame:
        """Read the categories and their direct parents."""
        return self.read(self.tables[2], schemas.CATEGORY_TREE, "categoryid")

    def read(self, table: str, schema: StructType, partition_column: str) -> DataFrame:
        """Read a table in equal ranges of an integer ``partition_column`` and apply ``schema``."""
        bounds_query = f'(SELECT MIN("{partition_column}") AS low, MAX("{partition_column}") AS high FROM {table}) bounds'
        lower_bound, upper_bound = self._load(bounds_query).first()
        df = self._load(
            table,
            partitionColumn=partition_column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
        )
        return df.to(schema)

    def _load(self, table: str, **options: str | int) -> DataFrame:
        session_options = {
            key.removeprefix(OPTION_PREFIX): value
            for key, value in self.spark.conf.getAll.items()
            if key.startswith(OPTION_PREFIX)
        }
        jdbc_options = {
            "fetchsize": 10_000,
            **session_options,
            **self.options,
            **options,
        }
        return self.spark.read.load(
            format="jdbc", url=self.url, dbtable=table, **jdbc_options
        )
