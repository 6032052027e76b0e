"""Last-touch attribution of cart events to recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_millis

from cartlift.functions.times import MILLIS_PER_MINUTE
from cartlift.operators.as_of import as_of_join
from cartlift.operators.joins import join_skewed
from cartlift.sources.storage import materialize

PAIR = ["user_id", "item_id"]


def attribute_carts(
    carts: DataFrame, requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Attribute each cart event to the latest prior response recommending that item to that user.

    ``carts`` has ``timestamp`` in epoch milliseconds, and ``responses`` holds the recommendations
    from replaying ``requests``. Adds ``served`` (whether the user had any earlier response) and
    the attributed ``request_id``, ``request_ts``, ``endpoint`` and first ``position`` of the item,
    which are null if unattributed. Timestamp ties resolve to the greatest request id.
    """
    request_info = requests.select("request_id", "user_id", "ts", "endpoint")
    # Flooring to milliseconds preserves "strictly before" against whole-millisecond cart times.
    requests_ms = request_info.withColumn("timestamp", unix_millis("ts"))
    impressions = materialize(join_skewed(responses, requests_ms, "request_id"))

    attribution = struct(
        "ts", "request_id", (-col("position")).alias("lead"), "endpoint"
    )
    carted_impressions = join_skewed(
        impressions, carts.select(PAIR).distinct(), PAIR, "left_semi"
    )
    touchpoints = carted_impressions.withColumn("credit", attribution)
    attributed = as_of_join(
        carts, touchpoints, PAIR, "timestamp", "credit", MILLIS_PER_MINUTE
    )

    first_responses = impressions.groupBy("user_id").agg(
        F.min("timestamp").alias("first_answer")
    )
    return join_skewed(attributed, first_responses, "user_id", "left").select(
        *carts.columns,
        (col("first_answer") < col("timestamp")).eqNullSafe(True).alias("served"),
        "credit.request_id",
        col("credit.ts").alias("request_ts"),
        "credit.endpoint",
        (-col("credit.lead")).alias("position"),
    )
