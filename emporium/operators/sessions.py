"""Visits: each user's events, cut where the user was away for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.scans import running_before

DEFAULT_GAP = "30 minutes"
COUNTED_TYPES = {"views": "view", "cart_adds": "add_to_cart", "purchases": "purchase"}


def user_sessions(events: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """One row per session: its first and last event, event counts and purchase revenue.

    An event starts a session if the user has none before it or the last one is
    ``gap`` or more ago. Events of one instant are added up first. The last
    event and the start of the session are then carried along each user's
    time, over ranges that split a busy user like any other, so no task sees
    all events of a user.
    """
    purchased = F.when(F.col("event_type") == "purchase", F.col("amount"))
    moments = events.groupBy("user_id", "event_ts").agg(
        F.count("*").alias("event_count"),
        *[F.count_if(F.col("event_type") == kind).alias(name) for name, kind in COUNTED_TYPES.items()],
        F.coalesce(F.sum(purchased), F.lit(0)).cast("decimal(38,4)").alias("revenue"),
    )
    known = running_before(moments, ["event_ts"], {"_last": ("max", "event_ts")}, group="user_id")
    away = F.col("_last").isNull() | (F.col("event_ts") >= F.col("_last") + F.expr(f"INTERVAL {gap}"))
    begun = known.withColumn("_start", F.when(away, F.col("event_ts"))).drop("_last")
    placed = running_before(begun, ["event_ts"], {"_begun": ("max", "_start")}, group="user_id")
    return placed.groupBy("user_id", F.coalesce("_start", "_begun").alias("session_start")).agg(
        F.max("event_ts").alias("session_end"),
        *[F.sum(c).alias(c) for c in ("event_count", *COUNTED_TYPES)],
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"),
    )
