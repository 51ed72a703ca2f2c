"""Column lists and type names of the layer tables."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
GOLD_MONEY = T.DecimalType(28, 2)
MART_MONEY = T.DecimalType(38, 2)

# The event types producers are expected to send.
CANONICAL_TYPES = ("view", "click", "add_to_cart", "purchase", "signup",
                   "subscription", "refund", "error")

# Event types that carry money and feed the finance marts.
REVENUE_TYPES = ("purchase", "refund", "subscription")

# Types whose amount counts as gross sales (refunds are the other side).
SALES_TYPES = ("purchase", "subscription")

# Columns every raw record is conformed to, in Silver order.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
])

BRONZE_COLUMNS = ["event_id", "event_time", "event_type", "user_id", "amount",
                  "currency", "_corrupt_record", "_source_file",
                  "_ingested_at", "date"]

SILVER_COLUMNS = BRONZE_COLUMNS + ["_silver_processed_at"]

# Stored tables also keep each record's position in its source file (Parquet
# row index or text line number), the last tie-breaker between deliveries.
BRONZE_TABLE_COLUMNS = BRONZE_COLUMNS + ["_source_pos"]
SILVER_TABLE_COLUMNS = SILVER_COLUMNS + ["_source_pos"]

GOLD_VALUE_COLUMNS = ["event_count", "unique_users", "total_amount",
                      "avg_amount", "last_event_at"]

GOLD_COLUMNS = (["event_date", "event_type"] + GOLD_VALUE_COLUMNS
                + ["_gold_aggregated_at"])

GOLD_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("total_amount", GOLD_MONEY),
    T.StructField("avg_amount", T.DoubleType()),
    T.StructField("last_event_at", T.TimestampType()),
    T.StructField("_gold_aggregated_at", T.TimestampType()),
])

# Columns compared when deciding whether two deliveries of one event differ.
EVENT_VALUE_COLUMNS = ["event_time", "event_type", "user_id", "amount",
                       "currency"]

# Raw JSON-lines schema declared up front for ingestion: scalars are read as
# text so that numbers and numeric strings both survive until conversion.
RAW_JSON_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("locale", T.StringType()),
        T.StructField("os", T.StringType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("page_url", T.StringType()),
    T.StructField("props", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])

# Columns of sessions, devices and channels that some raw formats carry.
FURTHER_SCHEMA = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("os", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("locale", T.StringType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("page_url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("props", T.StringType()),
])

# Raw Parquet schema as producers write it.
RAW_PARQUET_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("os", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("locale", T.StringType()),
    ])),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("page_url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("props", T.StringType()),
])
