"""Feature-table jobs: the time split, per-user features and future spend,
and the model inputs built from them (vector, keyed split, scaling).

The SQL constants give the same results in DuckDB over the input tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.ml import training
from emporium.operators import envelope, features, retail
from emporium.plans.ingest import SILVER_EVENTS_SQL
from emporium.sources import landing, layers, tables
from emporium.workspace import materialize, run_folder

# Split between history and future when the feature table is built for a given instant.
DEFAULT_CUTOFF = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)

CUTOFF_SQL = f"""
SELECT min_ts, max_ts,
       timezone('UTC', make_timestamp(epoch_us(min_ts) + (4 * (epoch_us(max_ts) - epoch_us(min_ts))) // 5))
         AS cutoff_ts
FROM (SELECT min(event_ts) AS min_ts, max(event_ts) AS max_ts FROM ({SILVER_EVENTS_SQL}) s) b
"""

TIME_CUTOFF_SQL = CUTOFF_SQL

TIME_SPLIT_SQL = f"""
SELECT s.*, CASE WHEN s.event_ts < c.cutoff_ts THEN 'history' ELSE 'future' END AS period
FROM ({SILVER_EVENTS_SQL}) s CROSS JOIN ({CUTOFF_SQL}) c
"""


def feature_sql(events_sql: str, with_target: bool = True, cutoff: str | None = None) -> str:
    """DuckDB statement of the feature table over any Silver-shaped events, split at 80% of the time or at ``cutoff``."""
    cutoff = f"SELECT TIMESTAMPTZ '{cutoff}' AS cutoff_ts" if cutoff else f"""
      SELECT timezone('UTC', make_timestamp(epoch_us(min(event_ts))
               + (4 * (epoch_us(max(event_ts)) - epoch_us(min(event_ts)))) // 5)) AS cutoff_ts
      FROM ({events_sql}) e"""
    target = (
        ", CAST(COALESCE(SUM(amount) FILTER (WHERE NOT h AND event_type = 'purchase'), 0) AS DOUBLE)"
        " AS target_revenue"
        if with_target
        else ""
    )
    return f"""
SELECT user_id, total_interactions, unique_items_viewed, active_days_count, recency_days,
       total_interactions / active_days_count AS avg_daily_activity,
       total_interactions / unique_items_viewed AS interaction_per_item,
       active_days_count / (recency_days + 1) AS loyalty_score{', target_revenue' if with_target else ''}
FROM (
  SELECT user_id,
         CAST(COUNT(*) FILTER (WHERE h) AS BIGINT) AS total_interactions,
         CAST(COUNT(DISTINCT item_id) FILTER (WHERE h) AS BIGINT) AS unique_items_viewed,
         CAST(COUNT(DISTINCT event_date) FILTER (WHERE h) AS BIGINT) AS active_days_count,
         CAST(date_diff('day', CAST(MAX(event_ts) FILTER (WHERE h) AT TIME ZONE 'UTC' AS DATE),
                        CAST(MAX(cutoff_ts) AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS recency_days
         {target}
  FROM (SELECT e.*, c.cutoff_ts, e.event_ts < c.cutoff_ts AS h
        FROM ({events_sql}) e CROSS JOIN ({cutoff}) c) t
  GROUP BY user_id
  HAVING COUNT(*) FILTER (WHERE h) > 0
) f
"""


USER_HISTORY_FEATURES_SQL = feature_sql(SILVER_EVENTS_SQL, with_target=False)
BUILD_FEATURE_TABLE_SQL = feature_sql(SILVER_EVENTS_SQL)
FEATURE_TABLE_AS_OF_SQL = feature_sql(SILVER_EVENTS_SQL, cutoff="2025-11-01 00:00:00+00")

FUTURE_SPENDING_SQL = f"""
SELECT user_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,4)) AS future_spend
FROM ({SILVER_EVENTS_SQL}) s CROSS JOIN ({CUTOFF_SQL}) c
WHERE s.event_ts >= c.cutoff_ts AND s.event_type = 'purchase'
GROUP BY user_id
"""

ORDER_EVENTS_SQL = """
SELECT DISTINCT timezone('UTC', o.o_orderdate) AS event_ts, CAST(o.o_custkey AS VARCHAR) AS user_id,
       'purchase' AS event_type, CAST(l.l_partkey AS VARCHAR) AS item_id, 1 AS quantity,
       CAST(l.l_extendedprice AS DECIMAL(18,4)) AS amount,
       CAST(timezone('UTC', o.o_orderdate) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE o.o_custkey IS NOT NULL AND o.o_orderdate IS NOT NULL AND l.l_partkey IS NOT NULL
"""
CUSTOMER_FEATURES_FROM_ORDERS_SQL = feature_sql(ORDER_EVENTS_SQL)

RETAIL_EVENTS_SQL = """
SELECT DISTINCT invoice_ts AS event_ts, customer_id AS user_id, 'purchase' AS event_type,
       stock_code AS item_id, invoice, stock_code, description, quantity,
       CAST(price AS DECIMAL(18,4)) AS price, CAST(quantity * price AS DECIMAL(29,4)) AS amount,
       CAST(invoice_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM retail_lines WHERE customer_id IS NOT NULL
"""
RETAIL_FEATURE_TABLE_SQL = feature_sql(RETAIL_EVENTS_SQL)

TRAIN_TEST_SPLIT_KEYED_SQL = f"""
SELECT user_id,
       CASE WHEN CAST('0x' || left(md5('42:' || user_id), 8) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM ({BUILD_FEATURE_TABLE_SQL}) f
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT user_id,
       [CAST(total_interactions AS DOUBLE), CAST(unique_items_viewed AS DOUBLE),
        CAST(active_days_count AS DOUBLE), CAST(recency_days AS DOUBLE), avg_daily_activity,
        interaction_per_item, loyalty_score] AS raw_features,
       target_revenue
FROM ({BUILD_FEATURE_TABLE_SQL}) f
"""


def _scaled(col: str) -> str:
    return (f"CASE WHEN COALESCE(sd_{col}, 0) = 0 THEN 0.0 "
            f"ELSE (CAST({col} AS DOUBLE) - mean_{col}) / sd_{col} END")


_FEATURES = [
    "total_interactions", "unique_items_viewed", "active_days_count", "recency_days",
    "avg_daily_activity", "interaction_per_item", "loyalty_score",
]

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN CAST('0x' || left(md5('42:' || user_id), 8) AS UBIGINT) % 100 < 80
                 THEN 'train' ELSE 'test' END AS split
  FROM ({BUILD_FEATURE_TABLE_SQL}) x
), s AS (
  SELECT {', '.join(f'AVG({c}) AS mean_{c}, STDDEV_SAMP({c}) AS sd_{c}' for c in _FEATURES)}
  FROM f WHERE split = 'train'
)
SELECT user_id, split, [{', '.join(_scaled(c) for c in _FEATURES)}] AS features
FROM f CROSS JOIN s
"""


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.silver_events(tables.read_messages(spark, data_dir))


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver parsed once and staged as a Parquet table in the work folder.

    The split needs two passes over Silver (the cutoff, then the
    features); reading the stored copy twice is cheaper than parsing every
    message twice, and recovery after a lost executor restarts from it.
    """
    return materialize(silver(spark, data_dir))


def time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The instant 80% of the way through the observed Silver period."""
    return features.time_cutoff(silver(spark, data_dir))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Silver row labelled history or future."""
    return features.time_split(stored_silver(spark, data_dir))


def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven behaviour features per user, from history only."""
    return features.user_history_features(stored_silver(spark, data_dir))


def future_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's purchase spend in the future period."""
    return features.future_spending(stored_silver(spark, data_dir))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: seven history features and future spend as ``target_revenue``."""
    return features.build_feature_table(stored_silver(spark, data_dir))


def feature_table_as_of(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The feature table with a given instant between history and future, whose target is all later spend."""
    return features.build_feature_table(silver(spark, data_dir), cutoff=cutoff)


def customer_features_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table over the order tables, each order line one purchase."""
    events = retail.order_events(tables.read_table(spark, data_dir, "orders"),
                                 tables.read_table(spark, data_dir, "lineitem"))
    return features.build_feature_table(materialize(events))


def retail_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """From retail lines to the feature table, through messages and Silver.

    Lines are read with the declared schema, encoded as messages and
    published to a landing folder; the landing folder is read back and
    Silver rules applied; Silver and the feature table are written and the
    saved feature table returned.
    """
    lines = tables.retail_lines(spark, data_dir)
    landing_dir = run_folder(spark, "retail-landing")
    landing.publish_messages(envelope.encode_envelope(lines).select("value"), landing_dir)
    messages = landing.read_landing(spark, landing_dir)
    silver_path = run_folder(spark, "retail-silver")
    layers.write_silver(envelope.silver_events(messages), silver_path)
    table = features.build_feature_table(layers.read_silver(spark, silver_path))
    path = run_folder(spark, "retail-features")
    layers.save_features(table, path)
    return layers.load_features(spark, path)


def write_feature_table(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write Silver (partitioned by event date), then the feature table built
    from the written Silver at ``path``, replacing any earlier table."""
    silver_path = run_folder(spark, "silver")
    layers.write_silver(silver(spark, data_dir), silver_path)
    layers.save_features(features.build_feature_table(layers.read_silver(spark, silver_path)), path)
    return path


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from Silver, save it, and return the saved rows."""
    path = write_feature_table(spark, data_dir, run_folder(spark, "feature-table"))
    return layers.load_features(spark, path)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, staged as a Parquet table in the work folder.

    Training makes many passes over it; the stored copy cuts the lineage
    back to the raw messages so passes (and recovery from a lost executor)
    never re-parse them.
    """
    return materialize(build_feature_table(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features of each user packed, in order, into one vector."""
    assembled = training.assemble_features(build_feature_table(spark, data_dir))
    return assembled.select("user_id", vector_to_array("raw_features").alias("raw_features"), "target_revenue")


def train_test_split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 20% of users held out for testing, by a hash of the user id."""
    return build_feature_table(spark, data_dir).select("user_id", training.keyed_split().alias("split"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's features scaled by statistics of training users only."""
    table = feature_table(spark, data_dir).withColumn("split", training.keyed_split())
    scaled = training.standardize(table.where(F.col("split") == "train"), table)
    return scaled.select("user_id", "split", vector_to_array("features").alias("features"))
