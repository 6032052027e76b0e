"""Point-in-time replay of logged requests, using only the events available at request time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from cartlift.operators import serving
from cartlift.operators.joins import join_skewed, union_all
from cartlift.operators.monitoring import (
    BLENDED_ENDPOINT,
    OFFLINE_ENDPOINT,
    ONLINE_ENDPOINT,
)
from cartlift.operators.ordering import add_running_total
from cartlift.operators.serving import (
    LIST_LENGTH,
    RECENT_CAPACITY,
    StoredLists,
    list_rows,
)
from cartlift.sources.storage import materialize

# Requests sharing these keys get the same lists; ``events_known`` is a per-user running count.
_REQUEST_STATE_KEYS = ["user_id", "events_known", "k"]


def replay_requests(
    request_log: DataFrame,
    live_events: DataFrame,
    scores: DataFrame,
    popular_items: DataFrame,
    neighbours: DataFrame,
) -> DataFrame:
    """Return one ``request_id, position, item_id`` row per recommendation in each response.

    Joining requests to all earlier events would be quadratic for highly active users. Instead,
    both are unioned into a timeline with a running event count per user, and each request looks
    up its few seed items by event number.
    """
    requests = _filter_valid_requests(request_log)
    max_k = requests.agg(F.max("k")).first()[0] or LIST_LENGTH
    personalized_recs = serving.personal_lists_by_length(scores, requests, max_k)
    nearest_neighbours = serving.closest_neighbours(neighbours, max_k)
    stored_lists = StoredLists(
        personalized_recs, popular_items, nearest_neighbours, max_k
    )

    timeline = materialize(_build_timeline(requests, live_events))
    requests_with_state = timeline.filter("is_request").select(
        "request_id", "endpoint", *_REQUEST_STATE_KEYS
    )
    request_states = requests_with_state.select(_REQUEST_STATE_KEYS).distinct()
    recs = stored_lists.answer(
        request_states, _get_seed_items(request_states, timeline), col("k")
    )

    endpoint = col("endpoint")
    response_items = (
        when(endpoint == OFFLINE_ENDPOINT, col("offline"))
        .when(endpoint == ONLINE_ENDPOINT, col("online"))
        .otherwise(col("blended"))
    )
    responses = join_skewed(requests_with_state, recs, _REQUEST_STATE_KEYS).withColumn(
        "answer", response_items
    )
    return list_rows(responses, "request_id", "answer")


def _filter_valid_requests(request_log: DataFrame) -> DataFrame:
    is_recs_endpoint = col("endpoint").isin(
        BLENDED_ENDPOINT, OFFLINE_ENDPOINT, ONLINE_ENDPOINT
    )
    return (
        request_log.withColumn("k", coalesce("k", lit(LIST_LENGTH)))
        .filter(is_recs_endpoint & isnotnull("user_id") & (col("k") >= 1))
        .select("user_id", "ts", "request_id", "endpoint", "k")
    )


def _build_timeline(requests: DataFrame, live_events: DataFrame) -> DataFrame:
    """Union events and requests and add ``events_known``. Events sort first on timestamp ties."""
    entries = union_all([live_events, requests]).withColumn(
        "is_request", isnotnull("request_id")
    )
    sort_order = ["ts", "is_request", "seq", "item_id"]
    is_event = (~col("is_request")).cast("int")
    return add_running_total(entries, "user_id", sort_order, "events_known", is_event)


def _get_seed_items(request_states: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the most recent events for each request state, as ``position`` and ``item_id``."""
    events = timeline.filter("NOT is_request").select(
        "user_id", col("events_known").alias("event_no"), "item_id"
    )
    positions = sequence(lit(1), least("k", "events_known", lit(RECENT_CAPACITY)))
    return (
        request_states.filter("events_known > 0")
        .withColumn("position", explode(positions))
        .withColumn("event_no", col("events_known") - col("position") + 1)
        .join(events, ["user_id", "event_no"])
    )
