"""Time-based event splits and user overlap between them.

::

    |------------ train ------------|-------------- test --------------|
    |------------ train ------------|------ labels ------|-- holdout --|
    |---------------------- history ---------------------|-- holdout --|

User comparisons run in ``num_partitions`` partitions. By default, this is estimated from the
events by ``grouping.estimate_num_partitions``.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    unix_millis,
    when,
)

from cartlift.functions.numbers import zero_if_null
from cartlift.functions.times import from_epoch_millis, to_epoch_millis
from cartlift.operators.grouping import count_per_key
from cartlift.sources.schemas import BIGINT

TRAIN = "train"
TEST = "test"
LABELS = "labels"
HOLDOUT = "holdout"

# Train/test cutoff for the study.
STUDY_CUT = datetime(2015, 9, 1, tzinfo=UTC)
# For retraining, the train/test cutoff is this many days before the last event.
TEST_DAYS = 30


@dataclass(frozen=True)
class TimeSplit:
    """Events split into start-inclusive periods. Null timestamps fall in the last period.

    ``source`` is filtered to a period before ``steps`` are applied, so the time predicate is
    pushed down to the scan even if a step rewrites timestamps. The source's ``timestamp`` may be
    a timestamp or epoch milliseconds. Use whole-minute cutoffs so that flooring cannot move an
    event into another period.
    """

    source: DataFrame
    test_start: datetime
    holdout_start: datetime | None = None
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def then(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a copy that applies an additional row-wise transformation to each period."""
        return replace(self, steps=(*self.steps, step))

    def with_holdout(self, end: datetime, days: int = 3) -> Self:
        """Split the test period into labels and a holdout of the last ``days`` before ``end``."""
        return replace(
            self, holdout_start=max(self.test_start, end - timedelta(days=days))
        )

    @property
    def train(self) -> DataFrame:
        return self._period(end=self.test_start)

    @property
    def test(self) -> DataFrame:
        return self._period(start=self.test_start)

    @property
    def labels(self) -> DataFrame:
        return self._period(self.test_start, self._holdout_cut)

    @property
    def holdout(self) -> DataFrame:
        return self._period(start=self._holdout_cut)

    @property
    def history(self) -> DataFrame:
        """The events before the holdout, which are available when generating recommendations."""
        return self._period(end=self._holdout_cut)

    def labelled(self) -> DataFrame:
        """Return all events with their period name in a ``split`` column."""
        events = self._period()
        split_name = when(_is_before_cutoff(events, self.test_start), TRAIN)
        if self.holdout_start is None:
            return events.withColumn("split", split_name.otherwise(TEST))
        split_name = split_name.when(
            _is_before_cutoff(events, self.holdout_start), LABELS
        )
        return events.withColumn("split", split_name.otherwise(HOLDOUT))

    @property
    def _holdout_cut(self) -> datetime:
        if self.holdout_start is None:
            raise ValueError("This split has no holdout; see with_holdout")
        return self.holdout_start

    def _period(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        events = self.source
        if start is not None:
            events = events.filter(
                ~_is_before_cutoff(events, start) | isnull("timestamp")
            )
        if end is not None:
            events = events.filter(_is_before_cutoff(events, end))
        for step in self.steps:
            events = step(events)
        return events


def split_at_date(events: DataFrame, cutoff: datetime = STUDY_CUT) -> TimeSplit:
    """Split events into train (before ``cutoff``) and test (at or after it)."""
    return TimeSplit(events, cutoff)


def split_tail_days(
    events: DataFrame, end: datetime, test_days: int = TEST_DAYS, holdout_days: int = 3
) -> TimeSplit:
    """Split into train, labels and holdout using 24-hour days back from ``end``, not midnight."""
    return TimeSplit(events, end - timedelta(days=test_days)).with_holdout(
        end, holdout_days
    )


def get_latest_event_time(
    events: DataFrame, items: DataFrame | None = None
) -> datetime:
    """Return the latest timestamp in the cleaned events, optionally restricted to ``items``."""
    if items is not None:
        latest_per_item = events.groupBy("item_id").agg(
            F.max("timestamp").alias("timestamp")
        )
        events = latest_per_item.join(items, "item_id", "left_semi")
    return from_epoch_millis(
        events.agg(unix_millis(F.max("timestamp"))).first()[0] or 0
    )


def split_summary(labelled_events: DataFrame) -> DataFrame:
    """Return the event, distinct user and cart counts and the timestamp range of each split."""
    return labelled_events.groupBy("split").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("target").alias("carts"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def cold_users(
    labelled_events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the cold-start users, who first appear after the training period."""
    return (
        _events_per_user(labelled_events, num_partitions)
        .filter("train = 0")
        .select("user_id")
    )


def common_users(
    labelled_events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the users with events both during and after the training period."""
    return (
        _events_per_user(labelled_events, num_partitions)
        .filter("train > 0 AND test > 0")
        .select("user_id")
    )


def split_user_overlap(
    labelled_events: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Count events and users in train and test, plus returning and cold-start test users."""
    in_train = col("train") > 0
    in_test = col("test") > 0
    return _events_per_user(labelled_events, num_partitions).agg(
        zero_if_null(F.sum("train")).alias("train_events"),
        zero_if_null(F.sum("test")).alias("test_events"),
        count_if(in_train).alias("train_users"),
        count_if(in_test).alias("test_users"),
        count_if(in_train & in_test).alias("common_users"),
        count_if(~in_train).alias("cold_users"),
    )


def _events_per_user(
    labelled_events: DataFrame, num_partitions: int | None
) -> DataFrame:
    is_train = col("split") == TRAIN
    return count_per_key(
        labelled_events, "user_id", num_partitions, train=is_train, test=~is_train
    )


def _is_before_cutoff(events: DataFrame, cutoff: datetime) -> Column:
    is_epoch_millis = events.schema["timestamp"].dataType == BIGINT
    return col("timestamp") < (to_epoch_millis(cutoff) if is_epoch_millis else cutoff)
