"""Jobs that serve users in the request log from precomputed recommendations and live events.

Popular items are computed from the events before ``cut``, unless ``lists_dir`` points to a
directory containing a published ``top_popular`` table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, isnotnull

from cartlift.operators import ranking, replay, serving
from cartlift.operators.attribution import attribute_carts
from cartlift.operators.cleaning import normalize_columns
from cartlift.operators.event_lines import parse_event_lines
from cartlift.operators.joins import join_skewed
from cartlift.operators.serving import LIST_LENGTH, StoredLists
from cartlift.plans.study_data import DEFAULT_CUT, StudyData
from cartlift.sources.schemas import CART, TOP_POPULAR
from cartlift.sources.shop import ShopDataset
from cartlift.sources.storage import TableStore, materialize


def rank_per_user(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the stored scores as a ranked recommendation table, without a top-k limit."""
    ranked = ranking.rank_per_user(ShopDataset(spark, data_dir).scores())
    return TableStore.for_output(spark, output_dir).write_parquet(
        "ranked_scores", ranked
    )


def recent_items(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each user's most recent items, newest first."""
    recent_events = serving.recent_events(ShopDataset(spark, data_dir).live_events(), k)
    return recent_events.select("user_id", "position", "item_id")


def similar_lookup(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Look up the precomputed nearest neighbours of each item in the live events."""
    shop = ShopDataset(spark, data_dir)
    return serving.similar_lookup(shop.live_events(), shop.neighbours(), k)


def offline_recs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    cut: str = DEFAULT_CUT,
    lists_dir: str | None = None,
) -> DataFrame:
    """Return each requesting user's precomputed recommendations, falling back to popular items."""
    study = StudyData(spark, data_dir, cut)
    users = serving.requesting_users(study.shop.requests())
    personalized_recs = serving.personal_lists(study.shop.scores(), k)
    recs = serving.offline_lists(
        users, personalized_recs, _load_popular_items(study, lists_dir), k
    )
    return serving.list_rows(recs, "user_id", "offline", "source")


def online_recs(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the nearest neighbours of each user's most recent items."""
    shop = ShopDataset(spark, data_dir)
    seed_events = serving.recent_events(shop.live_events(), k)
    neighbours = serving.closest_neighbours(shop.neighbours(), k)
    recs = serving.online_lists(seed_events, neighbours, ["user_id"], k)
    exploded_recs = serving.list_rows(recs, "user_id", "online", "online_scores")
    score = element_at("online_scores", col("position"))
    return exploded_recs.select("user_id", "position", "item_id", score.alias("score"))


def blended_recs(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = LIST_LENGTH,
    cut: str = DEFAULT_CUT,
    lists_dir: str | None = None,
) -> DataFrame:
    """Blend each requesting user's offline recommendations with neighbours of their recent items."""
    shop = ShopDataset(spark, data_dir)
    stored_lists = load_stored_lists(spark, data_dir, k, cut, lists_dir)
    users = serving.requesting_users(shop.requests())
    recs = serving.blended_recs(users, shop.live_events(), stored_lists)
    return serving.list_rows(recs, "user_id", "blended")


def replay_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: str = DEFAULT_CUT,
    lists_dir: str | None = None,
) -> DataFrame:
    """Reconstruct the response to each logged request from the events available at request time."""
    study = StudyData(spark, data_dir, cut)
    shop = study.shop
    popular_items = _load_popular_items(study, lists_dir)
    return replay.replay_requests(
        shop.requests(),
        shop.live_events(),
        shop.scores(),
        popular_items,
        shop.neighbours(),
    )


def attribute_carts_to_recs(
    spark: SparkSession,
    data_dir: str,
    *,
    cut: str = DEFAULT_CUT,
    lists_dir: str | None = None,
) -> DataFrame:
    """Attribute each new cart event to the last response that recommended its item.

    Requests with a null latency are treated as failed and excluded.
    """
    study = StudyData(spark, data_dir, cut)
    shop = study.shop
    parsed_lines = normalize_columns(parse_event_lines(shop.table("event_csv_lines")))
    cart_lines = parsed_lines.filter(col("event") == CART)
    carts = materialize(
        cart_lines.select("file_name", "line_no", "timestamp", "user_id", "item_id")
    )

    users = materialize(carts.select("user_id").distinct())
    tables = (
        shop.requests().filter(isnotnull("latency_s")),
        shop.live_events(),
        shop.scores(),
    )
    requests, live_events, scores = (
        join_skewed(df, users, "user_id", "left_semi") for df in tables
    )
    popular_items = _load_popular_items(study, lists_dir)
    neighbours = shop.neighbours()
    responses = replay.replay_requests(
        requests, live_events, scores, popular_items, neighbours
    )
    return attribute_carts(carts, requests, responses)


def load_stored_lists(
    spark: SparkSession,
    data_dir: str,
    k: int = LIST_LENGTH,
    cut: str = DEFAULT_CUT,
    lists_dir: str | None = None,
) -> StoredLists:
    """Load the scores, neighbours and popular items needed to serve top-``k`` recommendations."""
    study = StudyData(spark, data_dir, cut)
    shop = study.shop
    return StoredLists.prepare(
        shop.scores(), _load_popular_items(study, lists_dir), shop.neighbours(), k
    )


def _load_popular_items(study: StudyData, lists_dir: str | None) -> DataFrame:
    if lists_dir is None:
        return study.popular_items()
    return TableStore(study.items.sparkSession, lists_dir).read_parquet(
        "top_popular", TOP_POPULAR
    )
