"""Exploratory profiles of Silver and of the retail lines, Gold counts in
batch, and the profiling job that writes them all as tables.

The SQL constants give the same results in DuckDB over the input tables
(the approximate profiles have none: their results are estimates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import baskets, envelope, profiles, sessions
from emporium.operators.frames import union_all
from emporium.plans.ingest import SILVER_EVENTS_SQL
from emporium.schemas import RETAIL_LINE_SCHEMA, SILVER_COLUMNS
from emporium.sources import layers, tables
from emporium.workspace import run_folder

SILVER = f"({SILVER_EVENTS_SQL}) s"

BASIC_STATS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS total_rows, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(COUNT(DISTINCT event_type) AS BIGINT) AS unique_event_types
FROM {SILVER}
"""


def missing_values_sql(source: str, columns: list[str]) -> str:
    """DuckDB statement of null counts and shares per column of ``source``."""
    counts = ", ".join(f"CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS n_{c}" for c in columns)
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, n_{c} AS null_count, "
        f"CASE WHEN total > 0 THEN n_{c} / total END AS null_share FROM t"
        for c in columns
    )
    return f"WITH t AS (SELECT CAST(COUNT(*) AS BIGINT) AS total, {counts} FROM {source}) {rows}"


MISSING_VALUES_SQL = missing_values_sql(SILVER, SILVER_COLUMNS)
RETAIL_MISSING_VALUES_SQL = missing_values_sql("retail_lines", RETAIL_LINE_SCHEMA.fieldNames())

HOURLY_TRAFFIC_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', event_ts AT TIME ZONE 'UTC')) AS hour_start,
       CAST(COUNT(*) AS BIGINT) AS event_count
FROM {SILVER} GROUP BY 1
"""

HOUR_OF_DAY_TRAFFIC_SQL = f"""
SELECT CAST(hour(event_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, CAST(COUNT(*) AS BIGINT) AS event_count
FROM {SILVER} GROUP BY 1
"""

HOURLY_TRAFFIC_BY_TYPE_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', event_ts AT TIME ZONE 'UTC')) AS hour_start, event_type,
       CAST(COUNT(*) AS BIGINT) AS event_count
FROM {SILVER} GROUP BY 1, 2
"""

DAILY_TRAFFIC_SQL = f"""
SELECT event_date, CAST(COUNT(*) AS BIGINT) AS event_count FROM {SILVER} GROUP BY 1
"""

EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, CAST(COUNT(*) AS BIGINT) AS event_count,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM {SILVER} GROUP BY 1
"""


def histogram_sql(values: str, value: str, count_name: str, by: str | None = None, bins: int = 20) -> str:
    """DuckDB statement of an equal-width histogram, bins joined by their edges."""
    key = f"{by}, " if by else ""
    on_key = f"v.{by} = g.{by} AND " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
WITH v AS ({values}),
b AS (SELECT {key}MIN({value}) AS lo, MAX({value}) AS hi FROM v {group}),
g AS (
  SELECT {key}CAST(k AS INTEGER) AS bin, lo, hi,
         CASE WHEN lo = hi THEN CAST(lo AS DOUBLE) ELSE lo + (k - 1) * ((hi - lo) / {bins}) END AS bin_low,
         CASE WHEN lo = hi THEN CAST(lo AS DOUBLE) ELSE lo + k * ((hi - lo) / {bins}) END AS bin_high
  FROM b, range(1, {bins + 1}) t(k) WHERE lo <> hi OR k = 1
)
SELECT {key}bin, bin_low, bin_high, CAST(COUNT(v.{value}) AS BIGINT) AS {count_name}
FROM g LEFT JOIN v ON {on_key}(g.lo = g.hi OR (v.{value} >= g.bin_low
     AND (v.{value} < g.bin_high OR (g.bin = {bins} AND v.{value} = g.hi))))
GROUP BY {key}bin, bin_low, bin_high
"""


USER_ACTIVITY_HISTOGRAM_SQL = histogram_sql(
    f"SELECT user_id, COUNT(*) AS c FROM {SILVER} GROUP BY user_id", "c", "users")

GOLD_MINUTE_COUNTS_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_count,
       CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (SELECT timezone('UTC', date_trunc('minute', event_ts AT TIME ZONE 'UTC')) AS window_start,
             CAST(COUNT(*) AS BIGINT) AS event_count
      FROM {SILVER} GROUP BY 1) m
"""

GOLD_MINUTE_COUNTS_BY_TYPE_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, event_type, event_count,
       CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (SELECT timezone('UTC', date_trunc('minute', event_ts AT TIME ZONE 'UTC')) AS window_start, event_type,
             CAST(COUNT(*) AS BIGINT) AS event_count
      FROM {SILVER} GROUP BY 1, 2) m
"""


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelope.silver_events(tables.read_messages(spark, data_dir))


CUSTOMER_SESSIONS_SQL = f"""
SELECT user_id, MIN(event_ts) AS session_start, MAX(event_ts) AS session_end, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(COUNT(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(COALESCE(SUM(amount) FILTER (WHERE event_type = 'purchase'), 0) AS DECIMAL(38,4)) AS revenue
FROM (
  SELECT *, SUM(CASE WHEN event_ts < last_ts + INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY user_id ORDER BY event_ts) AS session
  FROM (SELECT *, LAG(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS last_ts
        FROM ({SILVER_EVENTS_SQL}) s) l
) n
GROUP BY user_id, session
"""


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH sold AS (SELECT DISTINCT invoice, stock_code FROM retail_lines WHERE quantity > 0),
n AS (SELECT COUNT(DISTINCT invoice) AS total FROM sold),
held AS (SELECT stock_code, COUNT(*) AS c FROM sold GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS item_a, b.stock_code AS item_b, COUNT(*) AS together
  FROM sold a JOIN sold b ON a.invoice = b.invoice AND a.stock_code <> b.stock_code
  GROUP BY 1, 2
)
SELECT item_a, item_b, CAST(together AS BIGINT) AS baskets, together / total AS support,
       together / a.c AS confidence, (together / a.c) / (b.c / total) AS lift
FROM pairs, n, held a, held b
WHERE a.stock_code = item_a AND b.stock_code = item_b AND together / total >= CAST(0.01 AS DOUBLE)
"""


def products_bought_together(spark: SparkSession, data_dir: str, min_support: float = baskets.MIN_SUPPORT) -> DataFrame:
    """Pairs of products that are often on one invoice, and how far that exceeds chance."""
    return baskets.bought_together(tables.retail_lines(spark, data_dir), min_support)


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's visits, ended by half an hour without an event."""
    return sessions.user_sessions(silver(spark, data_dir))


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver row count, distinct users and distinct event types."""
    return profiles.basic_stats(silver(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every Silver column."""
    return profiles.missing_values(silver(spark, data_dir), SILVER_COLUMNS)


def retail_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every retail-line column."""
    return profiles.missing_values(tables.retail_lines(spark, data_dir), RETAIL_LINE_SCHEMA.fieldNames())


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per UTC clock hour."""
    return profiles.hourly_traffic(silver(spark, data_dir))


def hour_of_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per UTC hour of day."""
    return profiles.hour_of_day_traffic(silver(spark, data_dir))


def hourly_traffic_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per UTC clock hour and event type."""
    return profiles.hourly_traffic(silver(spark, data_dir), by=["event_type"])


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events per UTC day."""
    return profiles.daily_traffic(silver(spark, data_dir))


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each Silver event type."""
    return profiles.event_type_distribution(silver(spark, data_dir))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of Silver events per user, 20 equal-width bins."""
    return profiles.user_activity_histogram(silver(spark, data_dir))


def gold_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-minute tumbling window over Silver, in batch."""
    return profiles.gold_minute_counts(silver(spark, data_dir))


def gold_minute_counts_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per one-minute window and event type over Silver, in batch."""
    return profiles.gold_minute_counts(silver(spark, data_dir), by=["event_type"])


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day (HyperLogLog++, 1% standard error)."""
    return profiles.approx_daily_users(silver(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user."""
    return profiles.approx_activity_quantiles(silver(spark, data_dir))


def write_profiles(silver_table: DataFrame, root: str) -> dict[str, str]:
    """Write every profile of ``silver_table`` as a table under ``root``; return the paths."""
    found = {
        "basic_stats": profiles.basic_stats(silver_table),
        "missing_values": profiles.missing_values(silver_table, SILVER_COLUMNS),
        **profiles.traffic_tables(silver_table),
        "user_activity_histogram": profiles.user_activity_histogram(silver_table),
    }
    paths = {name: f"{root}/{name}" for name in found}
    for name, table in found.items():
        tables.write_table(table, paths[name])
    return paths


def eda_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, read it back as a batch table and write every profile.

    Returns one row per profile table: its name, where it was written and
    how many rows it holds (counted from the written table).
    """
    silver_path = run_folder(spark, "silver")
    layers.write_silver(silver(spark, data_dir), silver_path)
    paths = write_profiles(layers.read_silver(spark, silver_path), run_folder(spark, "profiles"))
    return union_all([
        tables.read_layer(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("profile"), F.lit(path).alias("path"), "row_count")
        for name, path in paths.items()
    ])
