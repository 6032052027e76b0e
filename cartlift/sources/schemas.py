"""Explicit schemas for every table that is read. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampType()

# Event types in the shop's event log.
VIEW = "view"
CART = "addtocart"
PURCHASE = "transaction"
EVENT_TYPES = (VIEW, CART, PURCHASE)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Raw source tables from the shop. ``timestamp`` is in epoch milliseconds here.
RAW_EVENTS = schema(
    timestamp=BIGINT,
    visitorid=BIGINT,
    event=STRING,
    itemid=BIGINT,
    transactionid=BIGINT,
)
RAW_PROPERTIES = schema(timestamp=BIGINT, itemid=BIGINT, property=STRING, value=STRING)
CATEGORY_TREE = schema(categoryid=BIGINT, parentid=BIGINT)
CSV_LINES = schema(file_name=STRING, line_no=BIGINT, line=STRING)

# Logs and inputs of the recommendation service.
LIVE_EVENTS = schema(seq=BIGINT, ts=TIMESTAMP, user_id=BIGINT, item_id=BIGINT)
REQUEST_LOG = schema(
    request_id=BIGINT,
    ts=TIMESTAMP,
    endpoint=STRING,
    user_id=BIGINT,
    k=INT,
    latency_s=DOUBLE,
)
SCORES = schema(user_id=BIGINT, item_id=BIGINT, score=DOUBLE)
NEIGHBOURS = schema(item_id_init=BIGINT, item_id_sim=BIGINT, score=DOUBLE)
ITEM_VECTORS = schema(item_id=BIGINT, factors=ArrayType(FloatType()))

# Intermediate tables passed between the stages of a job.
STAGED_EVENTS = schema(
    timestamp=BIGINT, user_id=BIGINT, event=STRING, item_id=BIGINT, transactionid=BIGINT
)
STAGED_PROPERTIES = schema(
    timestamp=BIGINT, item_id=BIGINT, property=STRING, value=STRING
)
PROPERTY_HISTORY = schema(
    timestamp=TIMESTAMP, item_id=BIGINT, property=STRING, value=STRING
)
CURRENT_PROPERTIES = schema(
    item_id=BIGINT, property=STRING, timestamp=TIMESTAMP, value=STRING
)
ENRICHED_EVENTS = schema(
    timestamp=TIMESTAMP,
    user_id=BIGINT,
    event=STRING,
    item_id=BIGINT,
    transactionid=BIGINT,
    istransaction=INT,
    target=INT,
    available=STRING,
    categoryid=BIGINT,
    parentid=BIGINT,
)
EVENT_FEATURES = schema(
    timestamp=TIMESTAMP,
    user_id=BIGINT,
    item_id=BIGINT,
    available=INT,
    categoryid=BIGINT,
    parentid=BIGINT,
    istransaction=INT,
    day_of_week=INT,
    day=INT,
    hour=INT,
    rating=DOUBLE,
    target=INT,
)
ENCODED_EVENTS = schema(
    EVENT_FEATURES,
    user_id_enc=INT,
    item_id_enc=INT,
    categoryid_enc=INT,
    parentid_enc=INT,
)
CANDIDATES = schema(
    ENCODED_EVENTS,
    item_id_week=DOUBLE,
    item_viewed=BIGINT,
    rating_avg=DOUBLE,
    rating_std=DOUBLE,
)
DICTIONARIES = schema(dictionary=STRING, value=BIGINT, code=INT)

# Output tables published by the jobs.
TOP_POPULAR = schema(item_id=BIGINT, users=BIGINT, avg_rating=DOUBLE, rank=INT)
SIMILAR_ITEMS = schema(NEIGHBOURS, rank=INT)
RECOMMENDATIONS = schema(SCORES, rank=INT)
METRICS = schema(
    recall_top_popular=DOUBLE,
    coverage=DOUBLE,
    precision_5=DOUBLE,
    recall_5=DOUBLE,
    novelty_5=DOUBLE,
)
