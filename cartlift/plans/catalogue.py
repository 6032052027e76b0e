"""Item catalogue jobs: properties, ratings and nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import features, neighbours, properties
from cartlift.operators.cleaning import clean_properties, normalize_columns
from cartlift.operators.ordering import most_frequent
from cartlift.sources import schemas
from cartlift.sources.keyed_table import KeyedTable
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore


def latest_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with the latest value of each of the twelve common properties."""
    return properties.latest_properties(_load_property_history(spark, data_dir))


def item_property_values(
    spark: SparkSession, data_dir: str, *, item: int | None = None
) -> DataFrame:
    """Return the distinct property values in an item's history (default: most frequent item)."""
    history = _load_property_history(spark, data_dir)
    item_id = most_frequent(history, "item_id") if item is None else item
    return properties.item_property_values(history, item_id)


def top_properties(spark: SparkSession, data_dir: str, *, k: int = 20) -> DataFrame:
    """Return the top ``k`` properties by number of entries in the deduplicated history."""
    return properties.top_properties(_load_property_history(spark, data_dir), k)


def upsert_latest_properties(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the property files sequentially into the current properties table."""
    shop = ShopDataset(spark, data_dir)
    table = get_current_properties_table(TableStore.for_output(spark, output_dir))
    for source_name in ("item_properties_a", "item_properties_b"):
        merge_properties(table, shop.table(source_name))
    return table.read()


def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known item's event count and the 0-1 popularity rating used by the models."""
    events = normalize_columns(ShopDataset(spark, data_dir).events())
    return features.item_ratings(
        events, properties.get_known_items(_load_property_history(spark, data_dir))
    )


def item_neighbours(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Find each item's exact nearest neighbours by cosine similarity of the stored vectors."""
    return neighbours.item_neighbours(_load_item_vectors(spark, data_dir), k)


def item_neighbours_approx(
    spark: SparkSession, data_dir: str, *, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Find each item's approximate nearest neighbours at a fraction of the exact search's cost."""
    return neighbours.item_neighbours(_load_item_vectors(spark, data_dir), k, recall)


def get_current_properties_table(output_store: TableStore) -> KeyedTable:
    """Return the table of current property values, keyed by item and property."""
    table_store = output_store.child("current_properties")
    return KeyedTable(table_store, schemas.CURRENT_PROPERTIES, ["item_id", "property"])


def merge_properties(table: KeyedTable, raw_properties: DataFrame) -> None:
    """Upsert only the newer values of a batch, so merges are idempotent and order-independent."""
    batch = clean_properties(raw_properties)
    existing = table.read(only=batch.select(*table.keys).distinct())
    updates = properties.filter_newer_values(
        properties.get_current_values(batch), existing
    )
    table.upsert(updates, table.next_version())


def _load_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_properties(ShopDataset(spark, data_dir).properties())


def _load_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbours.usable_vectors(ShopDataset(spark, data_dir).table("item_vectors"))
