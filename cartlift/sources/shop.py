"""The shop's input tables."""

from pyspark.sql import DataFrame, SparkSession

from cartlift.session import enable_skew_handling
from cartlift.sources import schemas
from cartlift.sources.storage import TableStore

SOURCE_SCHEMAS = {
    "visitor_events": schemas.RAW_EVENTS,
    "item_properties_a": schemas.RAW_PROPERTIES,
    "item_properties_b": schemas.RAW_PROPERTIES,
    "category_tree": schemas.CATEGORY_TREE,
}
TABLE_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "event_csv_lines": schemas.CSV_LINES,
    "live_events": schemas.LIVE_EVENTS,
    "request_log": schemas.REQUEST_LOG,
    "stored_scores": schemas.SCORES,
    "stored_neighbours": schemas.NEIGHBOURS,
    "item_vectors": schemas.ITEM_VECTORS,
}


class ShopDataset:
    """Reads each table from a ``<name>.parquet`` file or directory with an explicit schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        enable_skew_handling(spark)
        self._folder = TableStore(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS`` without transforming it."""
        return self._folder.read_parquet(f"{name}.parquet", TABLE_SCHEMAS[name])

    def sources(self) -> dict[str, DataFrame]:
        """Return the four source tables used for training, keyed by name."""
        return {name: self.table(name) for name in SOURCE_SCHEMAS}

    def events(self) -> DataFrame:
        """Read the raw log of view, add-to-cart and purchase events."""
        return self.table("visitor_events")

    def properties(self) -> DataFrame:
        """Read and union the two parts of the raw item property history."""
        return self.table("item_properties_a").unionByName(
            self.table("item_properties_b")
        )

    def category_tree(self) -> DataFrame:
        """Read every category with its direct parent."""
        return self.table("category_tree")

    def live_events(self) -> DataFrame:
        """Read the item views reported to the recommendation service."""
        return self.table("live_events")

    def requests(self) -> DataFrame:
        """Read the request log of the recommendation service."""
        return self.table("request_log")

    def scores(self) -> DataFrame:
        """Read the published per-user candidates and their scores."""
        return self.table("stored_scores")

    def neighbours(self) -> DataFrame:
        """Read the published pairs of similar items."""
        return self.table("stored_neighbours")
