"""Feature-table rules on a small made-up case, leakage laws and control totals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.operators import features
from emporium.plans import features as feature_plans
from emporium.schemas import SILVER_SCHEMA

UTC = dt.timezone.utc


def ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def silver_rows(spark, rows):
    # Made-up Silver events: (user, time, type, item, quantity, price).
    out = []
    for user, when, kind, item, qty, price in rows:
        price = Decimal(price)
        out.append((when, user, kind, item, None, item, None, qty, price, Decimal(qty) * price, when.date()))
    return spark.createDataFrame(out, SILVER_SCHEMA)


SMALL_CASE = [
    ("u1", ts(1), "purchase", "A", 2, "2.50"),
    ("u1", ts(1, 12), "view", "B", 1, "9.00"),
    ("u1", ts(5, 9), "purchase", "A", 1, "2.50"),
    ("u2", ts(8, 23, 59), "purchase", "C", 1, "4.00"),
    ("u1", ts(9), "purchase", "A", 6, "2.55"),
    ("u1", ts(10, 8), "view", "B", 1, "9.00"),
    ("u3", ts(11), "purchase", "C", 3, "4.00"),
]


def test_cutoff_and_feature_values(spark):
    events = silver_rows(spark, SMALL_CASE)
    cutoff = features.time_cutoff(events).first()
    assert cutoff.cutoff_ts == dt.datetime(2024, 1, 9)
    table = {r.user_id: r for r in features.build_feature_table(events).collect()}
    assert set(table) == {"u1", "u2"}
    u1, u2 = table["u1"], table["u2"]
    assert (u1.total_interactions, u1.unique_items_viewed, u1.active_days_count, u1.recency_days) == (3, 2, 2, 4)
    assert (u1.avg_daily_activity, u1.interaction_per_item, u1.loyalty_score) == (1.5, 1.5, 0.4)
    assert u1.target_revenue == pytest.approx(15.30)
    assert (u2.total_interactions, u2.recency_days, u2.loyalty_score, u2.target_revenue) == (1, 1, 0.5, 0.0)


def test_event_at_cutoff_is_future(spark):
    events = silver_rows(spark, SMALL_CASE)
    periods = {(r.user_id, r.event_ts): r.period for r in features.time_split(events).collect()}
    assert periods[("u1", dt.datetime(2024, 1, 9))] == "future"
    assert periods[("u2", dt.datetime(2024, 1, 8, 23, 59))] == "history"


def test_future_rows_never_change_features(spark):
    events = silver_rows(spark, SMALL_CASE)
    cutoff = dt.datetime(2024, 1, 9, tzinfo=UTC)
    changed = silver_rows(spark, [r for r in SMALL_CASE if r[1] < cutoff] + [
        ("u1", ts(20), "purchase", "Z", 100, "1.00"), ("u2", ts(21), "view", "Q", 1, "1.00")])
    before = features.user_history_features(events, cutoff=cutoff).collect()
    after = features.user_history_features(changed, cutoff=cutoff).collect()
    assert sorted(before) == sorted(after)


def test_history_rows_never_change_targets(spark):
    cutoff = dt.datetime(2024, 1, 9, tzinfo=UTC)
    events = silver_rows(spark, SMALL_CASE)
    extra = silver_rows(spark, SMALL_CASE + [("u1", ts(2), "purchase", "Y", 9, "9.99")])
    def spend(df):
        return sorted(features.future_spending(df, cutoff=cutoff).collect())

    assert spend(events) == spend(extra)


def test_all_null_amounts_give_zero_spend(spark):
    rows = [(ts(1), "u9", "view", "A", None, "A", None, 1, Decimal("1"), Decimal("1"), ts(1).date()),
            (ts(10), "u9", "purchase", "A", None, "A", None, None, None, None, ts(10).date())]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    spend = features.future_spending(df).collect()
    assert [(r.user_id, r.future_spend) for r in spend] == [("u9", Decimal("0.0000"))]


def test_order_features_control_totals(spark):
    table = feature_plans.customer_features_from_orders(spark, data_dir("sf0.01"))
    totals = table.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target_revenue") == 0).alias("zero"),
        F.sum("total_interactions").alias("interactions"),
        F.sum("target_revenue").alias("revenue"),
    ).first()
    assert (totals.rows, totals.zero, totals.interactions) == (1496, 214, 48041)
    assert totals.revenue == pytest.approx(636_333_034.54, abs=0.01)


def test_feature_table_job_saves_and_missing_table_fails(spark):
    from emporium.sources import layers

    saved = feature_plans.feature_table_job(spark, data_dir("sf0.001"))
    assert saved.count() == feature_plans.build_feature_table(spark, data_dir("sf0.001")).count()
    with pytest.raises(layers.MissingTableError):
        layers.load_features(spark, "/nonexistent/feature_table").count()


def test_attach_target_matches_single_aggregate(spark):
    events = silver_rows(spark, SMALL_CASE)
    joined = features.attach_target(features.user_history_features(events), features.future_spending(events))
    assert sorted(joined.collect()) == sorted(features.build_feature_table(events).collect())
