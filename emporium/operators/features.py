"""Per-user features from history and spend in the future.

The observed period of Silver is split at the cutoff ``C``, a fixed
fraction of the way from the first to the last event (integer
microseconds, rounded down). Events before ``C`` are history, events at or
after it are future. Features only look at history and the target only at
future purchases, so a feature can never see the period it predicts.

The cutoff is a one-row aggregate (min and max event time); its single
value is fetched and attached to every event as a literal, which also lets
predicates on ``event_ts`` reach the scan. Features and target are columns
of one ``groupBy("user_id")`` with conditional aggregates, so the table
costs one shuffle of partial aggregates; the two distinct counts add an
``Expand`` that is deduplicated map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import features as FX
from emporium.functions.timecols import utc_date

HISTORY_FRACTION = 0.8
FUTURE_SPEND_TYPE = "decimal(38,4)"


def time_cutoff(events: DataFrame, fraction: float = HISTORY_FRACTION) -> DataFrame:
    """One row: ``min_ts``, ``max_ts`` and ``cutoff_ts`` of the events.

    ``cutoff_ts = min + floor(fraction x (max - min))`` in integer
    microseconds, with ``fraction`` taken as an exact ratio. All three are
    null when there are no events.
    """
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    bounds = events.agg(F.min("event_ts").alias("min_ts"), F.max("event_ts").alias("max_ts"))
    span = F.expr(f"((unix_micros(max_ts) - unix_micros(min_ts)) * {ratio.numerator}) div {ratio.denominator}")
    return bounds.withColumn("cutoff_ts", F.timestamp_micros(F.unix_micros("min_ts") + span))


def cutoff_instant(cutoff: DataFrame) -> Column:
    """The single ``cutoff_ts`` of a :func:`time_cutoff` frame as a literal (runs that one-row aggregate).

    It travels as microseconds: a Python datetime is local time, which is
    ambiguous in the hour that daylight saving repeats.
    """
    row = cutoff.select(F.unix_micros("cutoff_ts").alias("micros")).first()
    return F.timestamp_micros(F.lit(row["micros"] if row else None).cast("long"))


def attach_cutoff(events: DataFrame, cutoff: DataFrame | dt.datetime | Column | None) -> DataFrame:
    """Give every event the split instant as column ``cutoff_ts``.

    ``cutoff`` is the one-row frame of :func:`time_cutoff` (its value is
    fetched) or a fixed instant; either way it is attached as a literal, so
    filters on ``event_ts`` stay pushable. A null cutoff (no events) puts
    every event in neither period.
    """
    if isinstance(cutoff, DataFrame):
        cutoff = cutoff_instant(cutoff)
    value = cutoff if isinstance(cutoff, Column) else F.lit(cutoff).cast("timestamp")
    return events.withColumn("cutoff_ts", value)


def _with_cutoff(events: DataFrame, cutoff, fraction: float) -> DataFrame:
    return attach_cutoff(events, time_cutoff(events, fraction) if cutoff is None else cutoff)


def time_split(events: DataFrame, fraction: float = HISTORY_FRACTION, cutoff=None) -> DataFrame:
    """Every event labelled ``period = 'history'`` or ``'future'``."""
    cols = [c for c in events.columns if c != "cutoff_ts"]
    return _with_cutoff(events, cutoff, fraction).select(
        *cols,
        F.when(FX.is_history(), F.lit("history")).otherwise(F.lit("future")).alias("period"),
    )


def _feature_aggregates() -> list[Column]:
    return [
        FX.total_interactions().alias("total_interactions"),
        FX.unique_items_viewed().alias("unique_items_viewed"),
        FX.active_days_count().alias("active_days_count"),
        F.max(F.when(FX.is_history(), F.col("event_ts"))).alias("_last_ts"),
        F.max("cutoff_ts").alias("_cutoff_ts"),
    ]


def _finish_features(grouped: DataFrame, extra: list[str], today: Column | str = "_cutoff_ts") -> DataFrame:
    recency = F.datediff(utc_date(today), utc_date("_last_ts")).cast("long")
    out = grouped.where(F.col("total_interactions") > 0).withColumn("recency_days", recency)
    return out.select(
        "user_id",
        "total_interactions",
        "unique_items_viewed",
        "active_days_count",
        "recency_days",
        FX.avg_daily_activity().alias("avg_daily_activity"),
        FX.interaction_per_item().alias("interaction_per_item"),
        FX.loyalty_score().alias("loyalty_score"),
        *extra,
    )


def user_history_features(events: DataFrame, fraction: float = HISTORY_FRACTION, cutoff=None) -> DataFrame:
    """Seven behaviour features per user with at least one history event."""
    timed = _with_cutoff(events, cutoff, fraction)
    return _finish_features(timed.groupBy("user_id").agg(*_feature_aggregates()), [])


def forecast_features(events: DataFrame, fraction: float = HISTORY_FRACTION) -> DataFrame:
    """The seven features of every user with events in the latest stretch as long as a model's history.

    A model learns from the first ``fraction`` of the observed period what users
    spend in the rest of it. To look ahead by the same length, its history is
    moved up to the last event; ``recency_days`` counts to that event's date.
    """
    bounds = time_cutoff(events, fraction).select(*[F.unix_micros(c).alias(c) for c in ("min_ts", "max_ts", "cutoff_ts")]).first()
    if bounds["max_ts"] is None:
        return user_history_features(events, cutoff=F.lit(None).cast("timestamp"))
    start = bounds["min_ts"] + bounds["max_ts"] - bounds["cutoff_ts"]
    recent = events.where(F.col("event_ts") >= F.timestamp_micros(F.lit(start)))
    timed = attach_cutoff(recent, F.timestamp_micros(F.lit(bounds["max_ts"] + 1)))
    last = F.timestamp_micros(F.lit(bounds["max_ts"]))
    return _finish_features(timed.groupBy("user_id").agg(*_feature_aggregates()), [], today=last)


def future_spending(events: DataFrame, fraction: float = HISTORY_FRACTION, cutoff=None) -> DataFrame:
    """Each user's exact purchase spend in the future period.

    One row per user with at least one future purchase; null amounts are
    skipped, refunds net off, and a user whose amounts are all null gets 0.
    """
    timed = _with_cutoff(events, cutoff, fraction)
    purchases = timed.where(~FX.is_history() & FX.is_purchase())
    return purchases.groupBy("user_id").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(FUTURE_SPEND_TYPE).alias("future_spend")
    )


def build_feature_table(events: DataFrame, fraction: float = HISTORY_FRACTION, cutoff=None) -> DataFrame:
    """Seven history features and the future spend (``target_revenue``) per user.

    Users with no history are left out; users with history and no future
    purchase get a target of 0. Features and target come from one
    aggregate over the events.
    """
    timed = _with_cutoff(events, cutoff, fraction)
    grouped = timed.groupBy("user_id").agg(*_feature_aggregates(), FX.future_spend().alias("_spend"))
    target = F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("target_revenue")
    return _finish_features(grouped, [target])



def attach_target(history_features: DataFrame, spending: DataFrame) -> DataFrame:
    """Pair history features with future spend: users without future
    purchases keep their row with a target of 0.

    :func:`build_feature_table` computes both in one aggregate instead; this
    join form serves feature and spend tables built separately.
    """
    target = F.coalesce(F.col("future_spend"), F.lit(0)).cast("double").alias("target_revenue")
    joined = history_features.join(spending, "user_id", "left")
    return joined.select(*history_features.columns, target)
