"""Views of the landing table by arrival time: as-of snapshots, ingest
counts and records that arrive behind the event-time watermark.

No step needs one task to see all rows. Running totals are carried over
per-minute counts (:func:`emporium.operators.scans.running_by_day`). The
greatest event time before each record is carried over ranges of the arrival
order with about as many records each
(:func:`emporium.operators.scans.running_before`), so a minute in which a
large part of the data lands is split like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.timecols import utc_minute_start
from emporium.operators import envelope
from emporium.operators.scans import running_before, running_by_day
from emporium.schemas import REQUIRED_COLUMNS, SILVER_COLUMNS
from emporium.workspace import materialize

# Watermark delay of the streaming Silver layer.
DEFAULT_DELAY = "10 minutes"
ARRIVAL_ORDER = ["arrival_ts", "record_id"]


def read_as_of(bronze: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """The append-only landing table as it stood at ``as_of`` (arrival time).

    The predicate is a literal comparison on ``arrival_ts``, so it reaches
    the Parquet scan as a pushed filter.
    """
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return bronze.where(F.col("arrival_ts") <= bound)


def ingest_counts(bronze: DataFrame) -> DataFrame:
    """Landed records per UTC arrival minute, with a running total.

    The running total is carried over the per-minute counts (one row per
    minute that received data), never over the records themselves.
    """
    per_minute = bronze.groupBy(utc_minute_start("arrival_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    running = running_by_day(per_minute, "minute_start", "messages", "sum", inclusive=True, out="running_total")
    return running.select("minute_start", "messages", "running_total")


def late_arrivals(valid: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Valid records that arrive behind the event-time watermark.

    Records are taken in arrival order (``arrival_ts``, then ``record_id``).
    A record's watermark is the greatest ``event_ts`` among strictly earlier
    records, minus ``delay``; the record is late when its ``event_ts`` is
    before that watermark.
    """
    times = materialize(valid.select("record_id", "event_ts", "arrival_ts"), "event-times")
    rows = running_before(times, ARRIVAL_ORDER, {"_latest": ("max", "event_ts")})
    return (
        rows.withColumn("watermark_ts", F.col("_latest") - F.expr(f"INTERVAL {delay}"))
        .where(F.col("event_ts") < F.col("watermark_ts"))
        .select(
            "record_id",
            "event_ts",
            "arrival_ts",
            "watermark_ts",
            ((F.unix_micros("watermark_ts") - F.unix_micros("event_ts")) / 1e6).alias("behind_seconds"),
        )
    )


def required_events(bronze: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """The Silver rows that a stream with a watermark of ``delay`` cannot miss.

    A micro-batch drops what lies more than ``delay`` behind the greatest event
    time of earlier ones. However the arrivals are cut into micro-batches, a
    record is kept if it is not that far behind any record before it. Those
    count even if Silver rejects them for another field than the time.
    Of the copies of a message, one in time is enough.
    """
    parsed = envelope.parse_envelope(bronze)
    passes = F.col("parse_ok")
    for column in REQUIRED_COLUMNS:
        passes &= F.col(column).isNotNull()
    rows = envelope.to_silver_columns(parsed, extra=[*ARRIVAL_ORDER, passes.alias("_passes")])
    in_time = F.col("_latest").isNull() | (F.col("event_ts") >= F.col("_latest") - F.expr(f"INTERVAL {delay}"))
    placed = running_before(materialize(rows, "parsed-arrivals"), ARRIVAL_ORDER, {"_latest": ("max", "event_ts")})
    return envelope.deduplicate_events(placed.where(F.col("_passes") & in_time).select(*SILVER_COLUMNS))
