"""Declared schemas and fixed column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed message table: one row per record from the message bus.
BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Invoice lines as exported by the shop system.
RETAIL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 4)
AMOUNT_TYPE = T.DecimalType(29, 4)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", PRICE_TYPE),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("event_date", T.DateType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Fields a message must carry for its event to reach Silver.
REQUIRED_COLUMNS = ["event_ts", "user_id", "event_type", "item_id"]

# Model inputs, in the order they are packed into the feature vector.
FEATURE_COLUMNS = [
    "total_interactions",
    "unique_items_viewed",
    "active_days_count",
    "recency_days",
    "avg_daily_activity",
    "interaction_per_item",
    "loyalty_score",
]
LABEL_COLUMN = "target_revenue"

FEATURE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("total_interactions", T.LongType()),
        T.StructField("unique_items_viewed", T.LongType()),
        T.StructField("active_days_count", T.LongType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("avg_daily_activity", T.DoubleType()),
        T.StructField("interaction_per_item", T.DoubleType()),
        T.StructField("loyalty_score", T.DoubleType()),
        T.StructField("target_revenue", T.DoubleType()),
    ]
)

# The five regressors compared, by their reported names.
MODEL_NAMES = [
    "Linear_Regression",
    "Decision_Tree",
    "Random_Forest",
    "GBT_Regressor",
    "GLR_Regressor",
]
TREE_MODELS = ["Decision_Tree", "Random_Forest", "GBT_Regressor"]
LINEAR_MODELS = ["Linear_Regression", "GLR_Regressor"]

COMPARISON_SCHEMA = T.StructType(
    [
        T.StructField("Model", T.StringType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("R2", T.DoubleType()),
        T.StructField("Real_RMSE", T.DoubleType()),
        T.StructField("Real_MAE", T.DoubleType()),
    ]
)

# Factor that turns RMSE and MAE into Real_RMSE and Real_MAE. Its unit was
# never documented; it is kept as a parameter default.
ERROR_SCALE = 35.5
