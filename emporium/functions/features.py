"""Feature and target formulas as column expressions.

They expect an event frame that carries ``cutoff_ts`` beside the Silver
columns; the aggregates are meant for ``groupBy("user_id").agg(...)`` and
the ratios for the grouped result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_history() -> Column:
    """The event lies before the cutoff (an event at the cutoff is future)."""
    return F.col("event_ts") < F.col("cutoff_ts")


def is_purchase() -> Column:
    return F.col("event_type") == F.lit("purchase")


def total_interactions() -> Column:
    """Number of the user's history events."""
    return F.count_if(is_history())


def unique_items_viewed() -> Column:
    """Distinct items in the user's history, all event types, compared exactly."""
    return F.count_distinct(F.when(is_history(), F.col("item_id")))


def active_days_count() -> Column:
    """Distinct UTC dates with a history event."""
    return F.count_distinct(F.when(is_history(), F.col("event_date")))


def future_spend() -> Column:
    """Exact sum of future purchase amounts; null amounts skipped, refunds net off."""
    return F.sum(F.when(~is_history() & is_purchase(), F.col("amount")))


def avg_daily_activity() -> Column:
    """History events per active day."""
    return F.try_divide(F.col("total_interactions").cast("double"), F.col("active_days_count"))


def interaction_per_item() -> Column:
    """History events per distinct item."""
    return F.try_divide(F.col("total_interactions").cast("double"), F.col("unique_items_viewed"))


def loyalty_score() -> Column:
    """Active days over days since the last visit plus one."""
    return F.try_divide(F.col("active_days_count").cast("double"), F.col("recency_days") + 1)
