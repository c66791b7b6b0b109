"""Distributed building blocks: running aggregates, a repeatable choice of
rows per group, and size-checked broadcasts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.timecols import utc_date
from emporium.workspace import materialize

# About how many rows a task of a running aggregate takes.
ROWS_PER_RANGE = 100_000
# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` persisted, with a broadcast hint only if its row count is within ``max_rows``.

    Used for per-group statistics (one row per run, model or minute) that are
    joined back to the rows they summarise. The statistics are computed once
    (persisted, and recomputed from lineage if an executor is lost); beyond
    the bound the join stays a shuffle join.
    """
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def running_by_day(per_bucket: DataFrame, bucket: str, value: str, how: str, inclusive: bool,
                   out: str) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` over time buckets in ``bucket`` order.

    ``per_bucket`` holds one row per bucket (e.g. per minute). Totals of
    earlier days come from a window over one row per day; the order within
    a day from a window partitioned by day. No window sees more than one
    day of buckets or the (small) table of days.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    day = utc_date(bucket)
    rows = per_bucket.withColumn("_day", day)
    per_day = rows.groupBy("_day").agg(agg(value).alias("_day_value"))
    prior = per_day.select(
        "_day",
        agg("_day_value").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    end = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_day").orderBy(bucket).rowsBetween(Window.unboundedPreceding, end)
    local = rows.withColumn("_within", agg(value).over(within))
    joined = local.join(prior, "_day", "left")
    if how == "sum":
        combined = F.coalesce(F.col("_prior"), F.lit(0)) + F.coalesce(F.col("_within"), F.lit(0))
    else:
        combined = F.greatest(F.col("_prior"), F.col("_within"))
    return joined.withColumn(out, combined).drop("_day", "_prior", "_within")


def running_before(df: DataFrame, order: list[str], values: dict[str, tuple[str, str]],
                   group: str | None = None) -> DataFrame:
    """``df`` with running values over all strictly earlier rows in ``order``.

    ``values`` maps each new column to ``("sum" | "max", column)``; nulls are
    passed over, and a row with nothing before it gets null. With ``group``
    the values start anew in each group.

    Rows are range-partitioned by group and order, so every task holds about
    ``ROWS_PER_RANGE`` rows, however many there are and however many share a
    minute or a group. They are stored once, and both passes below read the same
    ranges: the first takes one value per range and carries it on to later
    ranges, the second runs inside each range.

    ``df`` is read three times, to count it, to find the ranges and to fill
    them. Give stored rows, not the outcome of costly steps.
    """
    keys = [group] if group else []
    ranges = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_RANGE))
    ranged = df.repartitionByRange(ranges, *[F.col(c) for c in keys + order]).withColumn("_range", F.spark_partition_id())
    stored = materialize(ranged, "ranges")
    aggregates = {"sum": F.sum, "max": F.max}

    per_range = stored.groupBy("_range", *keys).agg(*[aggregates[how](c).alias(out) for out, (how, c) in values.items()])
    ranges_before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_range.select(
        F.col("_range").alias("_at"), *[F.col(k).alias("_group") for k in keys],
        *[aggregates[how](out).over(ranges_before).alias(f"_{out}") for out, (how, _) in values.items()])

    rows_before = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = stored.repartitionById(ranges, "_range").withColumns({out: aggregates[how](c).over(rows_before) for out, (how, c) in values.items()})
    same = F.col("_range") == F.col("_at")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_group"))

    def combined(how: str, out: str) -> Column:
        if how == "max":
            return F.greatest(out, f"_{out}")
        return F.coalesce(F.col(out) + F.col(f"_{out}"), out, f"_{out}")

    return local.join(carried, same).select(*df.columns, *[combined(how, out).alias(out) for out, (how, _) in values.items()])


def first_by_hash(df: DataFrame, group: str, k: int) -> DataFrame:
    """``k`` rows of each group (all, if it has fewer), the same ones on every run: those with the least hashes.

    Rows are counted by the first 16 bits of their hash. That shows, for each
    group, up to which value of these bits the first ``k`` rows go, and only
    rows up to it are ranked: ``k`` and one part in 65,536 of the group. Rows with
    equal hashes go by their values.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns)).withColumn("_bits", F.shiftright("_hash", 48))
    counts = hashed.groupBy(group, "_bits").agg(F.count("*").alias("_rows"))
    up_to = F.sum("_rows").over(Window.partitionBy(group).orderBy("_bits"))
    full = counts.withColumn("_up_to", up_to).where(F.col("_up_to") >= k).groupBy(group).agg(F.min("_bits").alias("_most"))
    near = hashed.join(full, group, "left").where(F.col("_bits") <= F.coalesce("_most", "_bits"))
    place = F.row_number().over(Window.partitionBy(group).orderBy("_hash", *df.columns))
    return near.withColumn("_place", place).where(F.col("_place") <= k).select(*df.columns)
