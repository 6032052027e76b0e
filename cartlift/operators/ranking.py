"""Per-user ranking of scored candidates with columns ``user_id, item_id, score``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cartlift.operators.ordering import SortOrder, add_row_number, top_k_per_group


def rank_per_user(scores: DataFrame, distinct_items: bool = False) -> DataFrame:
    """Rank all of each user's candidates by descending score, starting at 1.

    An item can appear at several ranks. Set ``distinct_items`` to keep only its highest score.
    """
    return add_row_number(
        _select_candidates(scores, distinct_items), "user_id", _ranking_order()
    )


def top_k_per_user(
    scores: DataFrame, k: int = 5, distinct_items: bool = False
) -> DataFrame:
    """Return each user's top ``k`` candidates, ranked as in ``rank_per_user``."""
    return top_k_per_group(
        _select_candidates(scores, distinct_items), "user_id", _ranking_order(), k
    )


def _select_candidates(scores: DataFrame, distinct_items: bool) -> DataFrame:
    if distinct_items:
        return scores.groupBy("user_id", "item_id").agg(F.max("score").alias("score"))
    return scores.select("user_id", "item_id", "score")


def _ranking_order() -> SortOrder:
    return [desc("score"), "item_id"]
