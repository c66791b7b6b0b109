"""Exploratory profiles of an event table (normally Silver).

Every profile is an aggregate with map-side partial aggregation; the only
windows run over already-aggregated tables whose size is bounded by the
number of groups (event types, bins), never over raw rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.stats import bin_edges, equal_width_bin
from emporium.functions.timecols import utc_date, utc_hour_of_day, utc_hour_start
from emporium.operators.scans import broadcast_if_small
from emporium.workspace import materialize

HISTOGRAM_BINS = 20
QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99)


def basic_stats(events: DataFrame) -> DataFrame:
    """Row count, distinct users and distinct event types, compared exactly."""
    return events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("event_type").alias("unique_event_types"),
    )


def missing_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null count and null share of each column, one row per column.

    One aggregate computes every count; the wide row is then unpivoted.
    An empty string is not null. The share is null for an empty table.
    """
    cols = columns or df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, null_count)")
    share = F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows"))
    return long.select("column_name", "null_count", share.alias("null_share"))


def hourly_traffic(events: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Event count per UTC clock hour (and optional extra keys); empty hours omitted."""
    keys = [utc_hour_start("event_ts").alias("hour_start"), *(by or [])]
    return events.groupBy(*keys).agg(F.count(F.lit(1)).alias("event_count"))


def traffic_tables(events: DataFrame) -> dict[str, DataFrame]:
    """The traffic and event-type profiles, all from one count by hour and event type.

    That count is stored, with at most one row per hour and type, so the
    events are read once for the four tables.
    """
    counted = materialize(hourly_traffic(events, by=["event_type"]), "traffic")
    total = F.sum("event_count").alias("event_count")
    by_type = counted.groupBy("event_type").agg(total)
    everything = counted.agg(total).first()[0]
    return {
        "hourly_traffic": counted.groupBy("hour_start").agg(total),
        "hour_of_day_traffic": counted.groupBy(utc_hour_of_day("hour_start").alias("hour_of_day")).agg(total),
        "daily_traffic": counted.groupBy(utc_date("hour_start").alias("event_date")).agg(total),
        "event_type_distribution": by_type.withColumn("share", F.col("event_count") / F.lit(everything)),
    }


def hour_of_day_traffic(events: DataFrame) -> DataFrame:
    """Event count per UTC hour of day, 0 to 23, across all days."""
    return events.groupBy(utc_hour_of_day("event_ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def daily_traffic(events: DataFrame) -> DataFrame:
    """Event count per UTC calendar day."""
    return events.groupBy("event_date").agg(F.count(F.lit(1)).alias("event_count"))


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and share of each event type.

    The per-type counts are computed once and kept; their total (one
    number) is summed from them and divides each count.
    """
    counts = events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
    counts = counts.persist(StorageLevel.MEMORY_AND_DISK)
    total = counts.agg(F.sum("event_count")).first()[0]
    return counts.select("event_type", "event_count", (F.col("event_count") / F.lit(total)).alias("share"))


def events_per_user(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"))


def equal_width_histogram(values: DataFrame, value: str, bins: int = HISTOGRAM_BINS,
                          by: list[str] | None = None, count_name: str = "row_count") -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins per group of ``by``.

    Each group gets every bin, empty ones with 0; a group whose values are
    all equal gets one bin holding everything. Bounds come from one
    aggregate per group; the bin grid is bounded by groups x ``bins``.
    """
    keys = by or []
    bounds = values.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    if keys:
        bounds = broadcast_if_small(bounds)
        placed = values.join(bounds, keys)
    else:
        values = values.persist(StorageLevel.MEMORY_AND_DISK)
        lo, hi = bounds.first()
        bounds = bounds.sparkSession.createDataFrame([(lo, hi)], bounds.schema)
        placed = values.withColumns({"_lo": F.lit(lo).cast(bounds.schema["_lo"].dataType),
                                     "_hi": F.lit(hi).cast(bounds.schema["_hi"].dataType)})
    placed = placed.withColumn("bin", equal_width_bin(F.col(value), F.col("_lo"), F.col("_hi"), bins))
    counts = placed.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias(count_name))

    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = grid.where((F.col("_lo") != F.col("_hi")) | (F.col("bin") == 1))
    width = (F.col("_hi") - F.col("_lo")) / bins
    low, high = bin_edges(F.col("_lo").cast("double"), width, F.col("bin"))
    grid = grid.select(
        *keys,
        "bin",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo").cast("double")).otherwise(low).alias("bin_low"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo").cast("double")).otherwise(high).alias("bin_high"),
    )
    out = grid.join(counts, [*keys, "bin"], "left")
    return out.select(*keys, "bin", "bin_low", "bin_high",
                      F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def user_activity_histogram(events: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of events per user in ``bins`` equal-width bins.

    The per-user counts (one row per user) are kept after the pass that
    finds their range, so the events are read once.
    """
    return equal_width_histogram(events_per_user(events), "c", bins, count_name="users")


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day."""
    return events.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))


def approx_activity_quantiles(events: DataFrame, probabilities=QUANTILE_PROBABILITIES,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of events per user (rank error at most n/accuracy)."""
    counts = events_per_user(events)
    probs = list(probabilities)
    q = counts.agg(F.percentile_approx("c", probs, accuracy).alias("_q"))
    return q.select(
        F.posexplode("_q").alias("_i", "events_per_user")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("probability"),
        F.col("events_per_user").cast("long"),
    )


def gold_minute_counts(events: DataFrame, by: list[str] | None = None, duration: str = "1 minute") -> DataFrame:
    """Events per tumbling window (UTC, epoch-aligned) and optional extra keys."""
    grouped = events.groupBy(F.window("event_ts", duration).alias("w"), *(by or []))
    counted = grouped.agg(F.count(F.lit(1)).alias("event_count"))
    return counted.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *(by or []),
        "event_count",
        utc_date("w.start").alias("event_date"),
    )
