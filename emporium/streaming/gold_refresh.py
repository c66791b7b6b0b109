"""Bringing stored Gold counts in line with rows merged into Silver.

A Gold stream counts what the Silver stream writes and never sees rows that a
backfill adds later. A refresh counts only those rows, per window, and keeps
the counts beside the Gold table, under the name of the merge they come from.
Readers add them up. So no window is recounted from Silver, no file of the table changes, each
merge counts once however often a refresh runs or fails, and its
counts appear by one rename.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.frames import union_all
from emporium.operators.profiles import gold_minute_counts
from emporium.sources import layers
from emporium.streaming import backfill
from emporium.streaming.medallion import gold_schema
from emporium.workspace import materialize

WINDOW = ["window_start", "window_end", "event_date"]
GOLD_COLUMNS = ["window_start", "window_end", "event_count", "event_date"]


def create_gold(spark: SparkSession, silver_path: str, gold_path: str) -> None:
    """Write the counts of a Silver table as a new Gold table. Merged rows come with the first refresh."""
    gold_minute_counts(layers.read_silver(spark, silver_path)).write.parquet(gold_path)


def read_gold_table(spark: SparkSession, path: str) -> DataFrame:
    """Gold with the counts of all merges it has been refreshed with."""
    parts = [path, *backfill.published_merges(spark, path).values()]
    rows = union_all([spark.read.schema(gold_schema()).parquet(part) for part in parts])
    return rows.groupBy(*WINDOW).agg(F.sum("event_count").alias("event_count")).select(*GOLD_COLUMNS)


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Add the merges that Gold lacks; return the windows whose count changed.

    One row per window with ``previous_count`` (0 for a new window) and
    ``event_count``. Without new merges there are no rows. Refreshes of one
    table run one at a time.
    """
    done = backfill.published_merges(spark, gold_path)
    waiting = {name: path for name, path in backfill.published_merges(spark, silver_path).items() if name not in done}
    gold = read_gold_table(spark, gold_path)
    if not waiting:
        return gold.select("window_start", "window_end", F.lit(0).cast("long").alias("previous_count"), "event_count",
                           "event_date").limit(0)
    hidden = {}
    for name, path in waiting.items():
        hidden[name] = backfill.merge_path(gold_path, f"_{uuid.uuid4().hex}")
        gold_minute_counts(layers.read_silver(spark, path)).write.parquet(hidden[name])
    added = union_all([spark.read.schema(gold_schema()).parquet(path) for path in hidden.values()])
    added = added.groupBy(*WINDOW).agg(F.sum("event_count").alias("added"))
    # At most one value per calendar day.
    dates = [row[0] for row in added.select("event_date").distinct().collect()]
    before = gold.where(F.col("event_date").isin(dates)).select("window_start", F.col("event_count").alias("before"))
    previous = F.coalesce("before", F.lit(0))
    changed = materialize(added.join(before, "window_start", "left").select(
        "window_start", "window_end", previous.alias("previous_count"), (previous + F.col("added")).alias("event_count"),
        "event_date"), "changed-windows")
    for name, path in hidden.items():
        backfill.publish(spark, path, backfill.merge_path(gold_path, name))
    return changed
