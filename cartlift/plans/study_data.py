"""Datasets for the offline study, derived from the shop's source tables.

Events are filtered to items with at least one of the common properties. Those before the ``cut``
date are used for training, and the last three days of the remainder are the holdout.
"""

from datetime import UTC, datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from cartlift.operators import factors, features, popularity
from cartlift.operators.cleaning import (
    clean_events,
    clean_properties,
    normalize_columns,
)
from cartlift.operators.encoding import id_dictionaries, write_dictionaries
from cartlift.operators.grouping import estimate_num_partitions
from cartlift.operators.properties import COMMON_PROPERTIES, get_known_items
from cartlift.operators.splits import (
    STUDY_CUT,
    TimeSplit,
    get_latest_event_time,
    split_at_date,
)
from cartlift.plans.ranker_steps import CandidateBuilder, write_candidates
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore

DEFAULT_CUT = STUDY_CUT.date().isoformat()


class StudyData:
    """Views of the study's data. ``end``, ``tasks`` and ``feature_table`` are computed only once.

    Per-item and per-pair results are aggregated over all events and then filtered to the study's
    items, which avoids an event-level join.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT):
        self.shop = ShopDataset(spark, data_dir)
        self.properties = clean_properties(self.shop.properties())
        self.items = get_known_items(self.properties, COMMON_PROPERTIES)
        self.raw = split_at_date(self.shop.events(), start_of_day(cut))

    @cached_property
    def end(self) -> datetime:
        """Timestamp of the latest filtered event, at minute precision."""
        return get_latest_event_time(clean_events(self.raw.source), self.items)

    @cached_property
    def tasks(self) -> int:
        """Partition count for grouping filtered events, sized from the raw log to avoid a join."""
        return estimate_num_partitions(self.raw.source)

    @cached_property
    def feature_table(self) -> features.FeatureTable:
        """Feature table for the filtered events."""
        return features.FeatureTable.build(
            clean_events(self.raw.source), self.catalogue()
        )

    def catalogue(self) -> DataFrame:
        """Return the study's items with their latest properties."""
        category_tree = self.shop.category_tree()
        return features.build_item_catalogue(
            self.properties, category_tree, COMMON_PROPERTIES
        )

    def described_events(self) -> TimeSplit:
        """Return the event features, split into train, labels and holdout."""
        table = self.feature_table
        return self.raw.with_holdout(table.end).then(clean_events).then(table.describe)

    def keep(self, events: DataFrame) -> DataFrame:
        """Filter events to the study's items."""
        return features.filter_known_item_events(events, self.items)

    def events(self) -> TimeSplit:
        """Return the cleaned, filtered events, split into train and test."""
        return self.raw.then(clean_events).then(self.keep)

    def events_with_holdout(self) -> TimeSplit:
        """Return the cleaned, filtered events, split into train, labels and holdout."""
        return self.events().with_holdout(self.end)

    def ratings(self) -> DataFrame:
        """Compute ratings for the study's items."""
        return features.item_ratings(normalize_columns(self.raw.source), self.items)

    def popularity(self) -> DataFrame:
        """Return each study item's rating and its distinct user count in the training period."""
        return popularity.item_popularity(
            normalize_columns(self.raw.train), self.ratings()
        )

    def popular_items(self) -> DataFrame:
        """Return the cold-start list without ratings, which serving and evaluation do not need."""
        user_counts = popularity.count_users_per_item(normalize_columns(self.raw.train))
        return popularity.top_popular(self.keep(user_counts))

    def matrix(self) -> DataFrame:
        """Build the user-item interaction matrix for the training period."""
        return factors.interaction_matrix(
            normalize_columns(self.raw.train), self.ratings()
        )

    def write_dictionaries(self, store: TableStore) -> DataFrame:
        """Write the ID dictionaries for the feature table."""
        table = self.feature_table
        return write_dictionaries(
            store, id_dictionaries(table.rows, self.properties, table.items)
        )

    def write_candidates(
        self, store: TableStore, **builders: CandidateBuilder
    ) -> list[DataFrame]:
        """Write one candidate table per builder, along with the ID dictionaries."""
        split = self.described_events()
        return write_candidates(
            store, split, partial(self.write_dictionaries, store), **builders
        )


def split_filtered_events(events: DataFrame, cut: str) -> TimeSplit:
    """Split a stored table of already filtered events into train, labels and holdout."""
    return split_at_date(events, start_of_day(cut)).with_holdout(
        get_latest_event_time(events)
    )


def start_of_day(date_str: str) -> datetime:
    """Parse a date such as 2015-09-01 as midnight UTC."""
    return datetime.strptime(date_str, "%Y-%m-%d").replace(tzinfo=UTC)
