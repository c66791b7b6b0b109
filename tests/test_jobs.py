"""Jobs that write tables: what they store and return."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.ml import training
from emporium.operators.features import build_feature_table, forecast_features
from emporium.plans import features as feature_plans
from emporium.plans import models, profiling, reports
from emporium.schemas import MODEL_NAMES
from emporium.sources import layers, runs, tables

SCALE = "sf0.001"


def test_train_and_record_writes_everything(spark, tmp_path):
    root = str(tmp_path / "training")
    features_path = feature_plans.write_feature_table(spark, data_dir(SCALE), f"{root}/feature_table")
    comparison, fitted, predictions = models.train_and_record(spark, features_path, root)
    rows = {r.Model: r for r in comparison.collect()}
    assert sorted(rows) == sorted(MODEL_NAMES)
    assert sorted(layers.load_results(spark, f"{root}/results_csv").collect()) == sorted(comparison.collect())
    recorded = {r.model_type: r for r in runs.load_runs(spark, f"{root}/runs").collect()}
    assert sorted(recorded) == sorted(MODEL_NAMES)
    for name, record in recorded.items():
        assert record.run_name == name and record.status == "FINISHED"
        assert (record.rmse, record.mae) == (rows[name].RMSE, rows[name].MAE)
    assert sorted(os.listdir(f"{root}/models")) == sorted(f"model_{m}" for m in MODEL_NAMES)
    assert tables.read_layer(spark, f"{root}/importance").count() == 35
    assert tables.read_layer(spark, f"{root}/residuals").count() == predictions.count()


def test_train_and_record_fails_without_feature_table(spark, tmp_path):
    with pytest.raises(layers.MissingTableError):
        models.train_and_record(spark, str(tmp_path / "absent"), str(tmp_path / "out"))


UTC = dt.timezone.utc


def test_training_jobs_share_a_run_store(spark, tmp_path):
    store = str(tmp_path / "runs")
    instants = [dt.datetime(2025, 11, 1, tzinfo=UTC), dt.datetime(2025, 10, 1, tzinfo=UTC), dt.datetime(2025, 8, 1, tzinfo=UTC)]
    first = models.retraining_history_job(spark, data_dir("sf0.01"), instants[1:], store).collect()
    assert sorted(r.run_name for r in first) == sorted(MODEL_NAMES)  # nothing had landed by the other instant
    both = models.retraining_history_job(spark, data_dir("sf0.01"), instants[:1], store)
    assert both.count() == 10 and set(first) <= set(both.collect())
    compared = {r.Model: r.RMSE for r in models.train_compare_job(spark, data_dir("sf0.01"), store).collect()}
    records = runs.load_runs(spark, store)
    assert records.count() == 15 and records.select("run_id", "experiment").distinct().count() == 15
    assert {r.run_name: r.rmse for r in records.where("as_of is null").collect()} == compared


def test_a_round_knows_only_what_had_landed(spark, tmp_path):
    instant = dt.datetime(2025, 10, 15, tzinfo=UTC)
    messages = tables.read_messages(spark, data_dir("sf0.01"))
    known = str(tmp_path / "known")
    messages.where(F.col("arrival_ts") <= F.lit(instant)).write.parquet(f"{known}/event_messages.parquet")
    got = {r.run_name: r for r in models.retraining_history_job(spark, data_dir("sf0.01"), [instant]).collect()}
    for r in models.compare_models(spark, known).where(F.col("Model").isin("Linear_Regression", "GLR_Regressor")).collect():
        assert (got[r.Model].rmse, got[r.Model].mae) == pytest.approx((r.RMSE, r.MAE))


def test_spend_forecast(spark, tmp_path):
    events = feature_plans.stored_silver(spark, data_dir("sf0.01"))
    table = feature_plans.feature_table(spark, data_dir("sf0.01"))
    models.save_models(table, str(tmp_path))
    forecast = models.spend_forecast_job(spark, data_dir("sf0.01"), str(tmp_path)).cache()
    bounds = feature_plans.time_cutoff(spark, data_dir("sf0.01")).first()
    recent = events.where(F.col("event_ts") >= F.lit(bounds.min_ts + (bounds.max_ts - bounds.cutoff_ts)))
    users = {r.user_id: r for r in recent.groupBy("user_id").agg(
        F.count("*").alias("n"), F.countDistinct("event_date").alias("days"), F.max("event_date").alias("last")).collect()}
    assert forecast.count() == 5 * len(users) and {r.user_id for r in forecast.collect()} == set(users)
    features = {r.user_id: r for r in forecast_features(events).collect()}
    for user, r in users.items():
        f = features[user]
        assert (f.total_interactions, f.active_days_count, f.recency_days) == (r.n, r.days, (bounds.max_ts.date() - r["last"]).days)
    train = training.train_test_split(table)[0].agg(F.min("target_revenue"), F.max("target_revenue")).first()
    trees = forecast.where(F.col("Model").isin("Decision_Tree", "Random_Forest"))
    assert all(train[0] - 1e-9 <= r.prediction <= train[1] + 1e-9 for r in trees.collect())


def test_backtest_uses_no_later_event(spark, tmp_path):
    cutoff, horizon = dt.datetime(2025, 10, 20, tzinfo=UTC), dt.timedelta(days=10)
    cutoffs = [cutoff, dt.datetime(2025, 9, 1, tzinfo=UTC)]
    got = {r.Model: r for r in models.backtest_job(spark, data_dir("sf0.01"), cutoffs, horizon).collect()}
    assert sorted(got) == sorted(MODEL_NAMES)  # nobody to train on at the other cutoff
    assert all(r.RMSE >= r.MAE >= 0 and r.R2 <= 1 for r in got.values())
    events = feature_plans.stored_silver(spark, data_dir("sf0.01"))
    table = lambda at: build_feature_table(events.where(F.col("event_ts") < F.lit(at + horizon)), cutoff=at)
    _, scored = training.fit_predict("Linear_Regression", table(cutoff - horizon), table(cutoff))
    expected = training.error_metrics(scored.withColumn("m", F.lit(1)), ["m"]).first()
    r = got["Linear_Regression"]
    assert (r.test_users, r.RMSE, r.MAE) == pytest.approx((expected.n_rows, expected.RMSE, expected.MAE))
    assert models.backtest_job(spark, data_dir("sf0.01"), cutoffs[1:], horizon).count() == 0


def test_model_diagnostics_job_tables(spark):
    counts = {(r.table, r.Model): r.row_count for r in models.model_diagnostics_job(spark, data_dir(SCALE)).collect()}
    for name in MODEL_NAMES:
        assert counts[("importance", name)] == 7
        assert counts[("identity_line", name)] == 1
        assert counts[("residual_histogram", name)] in (1, 20)
        assert counts[("residual_density", name)] in (0, 200)
        assert counts[("residuals", name)] == counts[("actual_vs_predicted", name)]


def test_eda_profile_job_tables(spark):
    counts = {r.profile: r.row_count for r in profiling.eda_profile_job(spark, data_dir(SCALE)).collect()}
    assert counts["basic_stats"] == 1 and counts["missing_values"] == 11
    assert counts["user_activity_histogram"] == 20 and 0 < counts["hour_of_day_traffic"] <= 24
    assert counts["daily_traffic"] == profiling.daily_traffic(spark, data_dir(SCALE)).count()


def test_end_to_end_reports(spark):
    counts = {r.table: r.row_count for r in reports.end_to_end_reports(spark, data_dir(SCALE)).collect()}
    lines = tables.retail_lines(spark, data_dir(SCALE))
    assert counts["bronze"] == lines.count()
    with_customer = lines.where(F.col("customer_id").isNotNull()).distinct().count()
    assert 0 < counts["silver"] <= with_customer
    assert counts["results_csv"] == 5 and counts["runs"] == 5
    assert counts["feature_table"] > 0 and counts["diagnostics/importance"] == 35
