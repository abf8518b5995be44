"""Declared schemas for every table the package reads or writes.

Nothing is inferred: inference would turn valid product ids such as ``004211``
or ``37e912`` into numbers.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Model names double as the names of the two stored history tables.
MODEL_VIEWS = "top_20"
MODEL_CTR = "top_20_ctr"
MODELS = (MODEL_VIEWS, MODEL_CTR)

# The two ad event types that matter; anything else (other case included) is ignored.
IMPRESSION = "impression"
CLICK = "click"

ADVERTISERS = StructType([StructField("advertiser_id", StringType())])

PRODUCT_VIEWS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("date", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)

AD_EVENTS = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("date", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)

# Stored history as the serving database keeps it.
STORED_TOP_20 = StructType(
    [
        StructField("adv_id", StringType()),
        StructField("product_id", StringType()),
        StructField("cantidad", IntegerType()),
        StructField("fecha_recom", StringType()),
    ]
)

STORED_TOP_20_CTR = StructType(
    [
        StructField("adv_id", StringType()),
        StructField("product_id", StringType()),
        StructField("click", IntegerType()),
        StructField("impression", IntegerType()),
        StructField("clickthroughrate", FloatType()),
        StructField("fecha_recom", StringType()),
    ]
)

STORED = {MODEL_VIEWS: STORED_TOP_20, MODEL_CTR: STORED_TOP_20_CTR}

# Typed rankings as the daily job produces them.
VIEW_RANKING = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("views", LongType()),
        StructField("rank", IntegerType()),
        StructField("rec_date", DateType()),
    ]
)

CTR_RANKING = StructType(
    [
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("clicks", LongType()),
        StructField("impressions", LongType()),
        StructField("ctr", DoubleType()),
        StructField("rank", IntegerType()),
        StructField("rec_date", DateType()),
    ]
)

# Both models in one table; score columns of the other model are null.
MODEL_RANKING = StructType(
    [
        StructField("model", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("rank", IntegerType()),
        StructField("views", LongType()),
        StructField("clicks", LongType()),
        StructField("impressions", LongType()),
        StructField("ctr", DoubleType()),
        StructField("rec_date", DateType()),
    ]
)

# Stored history with real types, one table for both models.
TYPED_HISTORY = StructType(
    [
        StructField("model", StringType()),
        StructField("advertiser_id", StringType()),
        StructField("product_id", StringType()),
        StructField("views", LongType()),
        StructField("clicks", LongType()),
        StructField("impressions", LongType()),
        StructField("ctr", DoubleType()),
        StructField("rec_date", DateType()),
    ]
)

# Columns of each model's table in the history store (partitioned by rec_date).
STORE_COLUMNS = {
    MODEL_VIEWS: ["model", "advertiser_id", "product_id", "rank", "views", "rec_date"],
    MODEL_CTR: ["model", "advertiser_id", "product_id", "rank", "clicks", "impressions", "ctr", "rec_date"],
}

STORE_DDL = {
    MODEL_VIEWS: "model STRING, advertiser_id STRING, product_id STRING, rank INT, views BIGINT, rec_date DATE",
    MODEL_CTR: (
        "model STRING, advertiser_id STRING, product_id STRING, rank INT, clicks BIGINT, "
        "impressions BIGINT, ctr DOUBLE, rec_date DATE"
    ),
}

QUARANTINE_REASON = StructField("reason", StringType())

__all__ = [
    "ADVERTISERS",
    "AD_EVENTS",
    "CLICK",
    "CTR_RANKING",
    "IMPRESSION",
    "MODELS",
    "MODEL_CTR",
    "MODEL_RANKING",
    "MODEL_VIEWS",
    "PRODUCT_VIEWS",
    "QUARANTINE_REASON",
    "STORED",
    "STORED_TOP_20",
    "STORED_TOP_20_CTR",
    "STORE_COLUMNS",
    "STORE_DDL",
    "TYPED_HISTORY",
    "VIEW_RANKING",
]
