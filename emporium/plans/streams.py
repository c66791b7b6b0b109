"""Streaming jobs: Bronze ingestion, streaming Silver and Gold, a restarted
medallion run, and the insert-only backfill of Silver.

The stored landing table is replayed into a landing folder in arrival
order, a few arrival ranges at a time; after each range lands, the layers
catch up with ``availableNow`` runs that resume from their checkpoints.
So every job both streams in arrival order and restarts from checkpoints
between micro-batches, as a scheduled streaming job would.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import envelope
from emporium.operators.frames import row_counts
from emporium.plans.features import feature_sql
from emporium.plans.ingest import PARSED_MESSAGES_SQL, SILVER_EVENTS_SQL, VALID_EVENTS_SQL
from emporium.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from emporium.sources import landing, tables
from emporium.streaming import backfill, erasure, gold_refresh
from emporium.streaming.compaction import ROWS_PER_FILE
from emporium.streaming.medallion import MedallionPaths, read_layer_table, run_medallion
from emporium.workspace import run_folder, temporary_folder

# Arrival ranges that the landing table is replayed in, at least; large tables take more.
REPLAY_SLICES = 4
# Bronze holds every landed record unchanged (DuckDB over the input tables).
BRONZE_INGEST_SQL = "SELECT record_id, source, arrival_ts, value FROM event_messages"

# Windows with more Silver rows than the records before the split give.
GOLD_BACKFILL_REFRESH_SQL = f"""
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       CAST(COUNT(*) FILTER (WHERE first_arrival < TIMESTAMPTZ '2025-11-01 00:00:00+00') AS BIGINT) AS previous_count,
       CAST(COUNT(*) AS BIGINT) AS event_count, CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM (
  SELECT timezone('UTC', date_trunc('minute', event_ts AT TIME ZONE 'UTC')) AS window_start,
         MIN(arrival_ts) AS first_arrival
  FROM ({VALID_EVENTS_SQL}) v
  GROUP BY {", ".join(SILVER_COLUMNS)}
) s
GROUP BY window_start
HAVING MAX(first_arrival) >= TIMESTAMPTZ '2025-11-01 00:00:00+00'
"""

# Customers to erase when none are named.
ERASED_USERS = ["50000"]


def layer_counts_sql(messages: str, predictions: str) -> str:
    """DuckDB statement of the rows in each layer that the given tables lead to."""
    silver = SILVER_EVENTS_SQL.replace("FROM event_messages", f"FROM {messages}")
    return f"""
SELECT 'bronze' AS layer, COUNT(*) AS n FROM {messages}
UNION ALL SELECT 'silver', COUNT(*) FROM ({silver}) s
UNION ALL SELECT 'gold', COUNT(DISTINCT date_trunc('minute', event_ts AT TIME ZONE 'UTC')) FROM ({silver}) s
UNION ALL SELECT 'feature_table', COUNT(*) FROM ({feature_sql(silver)}) f
UNION ALL SELECT 'predictions', COUNT(*) FROM {predictions}
"""


CUSTOMER_ERASURE_SQL = f"""
WITH remaining AS (
  SELECT record_id, source, arrival_ts, value FROM ({PARSED_MESSAGES_SQL}) p
  WHERE NOT COALESCE(CASE WHEN parse_ok THEN user_id = '50000' ELSE contains(value, '50000') END, FALSE)
), other_predictions AS (
  SELECT * FROM scored_users WHERE user_id IS DISTINCT FROM '50000'
)
SELECT layer, b.n AS rows_before, a.n AS rows_after
FROM ({layer_counts_sql("event_messages", "scored_users")}) b
JOIN ({layer_counts_sql("remaining", "other_predictions")}) a USING (layer)
"""

# Silver is first built from records that arrived before this instant, then backfilled.
BACKFILL_SPLIT = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)


def replay_medallion(spark: SparkSession, data_dir: str, layers: tuple[str, ...],
                     gold_by: dict[str, list[str] | None] | None = None,
                     slices: int = REPLAY_SLICES) -> MedallionPaths:
    """Replay the landed messages through the chosen layers; return where they were written."""
    messages = tables.read_table(spark, data_dir, "event_messages").select(*BRONZE_SCHEMA.fieldNames())
    paths = MedallionPaths(run_folder(spark, "medallion"))
    landing_dir = paths.table("landing")
    for _ in landing.replay_by_arrival(messages, landing_dir, slices):
        run_medallion(spark, landing_dir, paths, layers=layers, gold_by=gold_by)
    return paths


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed messages into the append-only Bronze table, unchanged."""
    paths = replay_medallion(spark, data_dir, ("bronze",))
    return read_layer_table(spark, paths, "bronze")


def silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze into Silver with a 10-minute watermark, partitioned by event date."""
    paths = replay_medallion(spark, data_dir, ("bronze", "silver"))
    return read_layer_table(spark, paths, "silver")


def gold_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into Gold: events per closed one-minute window."""
    paths = replay_medallion(spark, data_dir, ("bronze", "silver", "gold"))
    return read_layer_table(spark, paths, "gold")


def gold_minute_by_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Silver into Gold by one-minute window and event type."""
    layer = "gold_by_type"
    paths = replay_medallion(spark, data_dir, ("bronze", "silver", layer), gold_by={layer: ["event_type"]})
    return read_layer_table(spark, paths, layer, by=["event_type"])


def medallion_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three layers with stops and restarts; report each layer's row count."""
    paths = replay_medallion(spark, data_dir, ("bronze", "silver", "gold"))
    layers = {layer: read_layer_table(spark, paths, layer) for layer in ("bronze", "silver", "gold")}
    return row_counts(layers, label="layer")


def gold_backfill_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early arrivals per minute, merge every record into Silver, and report the windows that a refresh changes."""
    messages = tables.read_messages(spark, data_dir)
    root = run_folder(spark, "gold-refresh")
    silver, gold = f"{root}/silver", f"{root}/gold"
    early = messages.where(F.col("arrival_ts") < F.lit(BACKFILL_SPLIT))
    backfill.create_silver(envelope.silver_events(early), silver)
    gold_refresh.create_gold(spark, silver, gold)
    backfill.merge_into_silver(spark, envelope.silver_events(messages), silver)
    return gold_refresh.refresh_gold(spark, silver, gold)


def silver_compaction_job(spark: SparkSession, data_dir: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Stream Silver, merge in what came too late for the stream, and compact the files of every date."""
    path = replay_medallion(spark, data_dir, ("bronze", "silver")).table("silver")
    backfill.merge_into_silver(spark, envelope.silver_events(tables.read_messages(spark, data_dir)), path)
    return backfill.compact_silver(spark, path, rows_per_file)


def customer_erasure_job(spark: SparkSession, data_dir: str, users: list[str] = ERASED_USERS) -> DataFrame:
    """Store all layers, erase ``users`` from every one, resume the stream, and report the rows before and after.

    The layers that still hold the customers were made by this job, which removes them.
    """
    messages = tables.read_messages(spark, data_dir)
    predictions = tables.read_table(spark, data_dir, "scored_users")
    with temporary_folder(spark, "layers") as root:
        before = erasure.create_layers(messages, envelope.silver_events(messages), predictions, f"{root}/all")
        counted = {r["layer"]: r["row_count"] for r in row_counts(erasure.read_layers(spark, before), label="layer").collect()}
        after = erasure.erase_customers(spark, before, users, run_folder(spark, "layers-after-erasure"))
    erasure.resume_bronze(spark, after)
    remaining = row_counts(erasure.read_layers(spark, after), label="layer")
    rows_before = F.create_map(*[F.lit(x) for pair in counted.items() for x in pair])[F.col("layer")]
    return remaining.select("layer", rows_before.cast("long").alias("rows_before"), F.col("row_count").alias("rows_after"))


def silver_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from early arrivals, then merge every record in, insert-only."""
    messages = tables.read_messages(spark, data_dir)
    path = run_folder(spark, "silver-backfill")
    early = messages.where(F.col("arrival_ts") < F.lit(BACKFILL_SPLIT))
    backfill.create_silver(envelope.silver_events(early), path)
    backfill.merge_into_silver(spark, envelope.silver_events(messages), path)
    return backfill.read_silver_table(spark, path)
