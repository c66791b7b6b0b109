"""Model jobs: the five regressors on the feature table, their comparison,
importances, saved-model scoring, and the training and diagnostics jobs
that write everything as tables.

The feature table is staged as a Parquet table in the work folder before
any training, so MLlib's many passes never recompute it from raw messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.ml import importance, training
from emporium.operators import diagnostics, drift, envelope
from emporium.operators.frames import union_all
from emporium.operators.features import build_feature_table as build_features
from emporium.operators.features import forecast_features
from emporium.plans.features import feature_table, stored_silver, write_feature_table
from emporium.schemas import FEATURE_COLUMNS, LINEAR_MODELS, MODEL_NAMES, TREE_MODELS
from emporium.sources import layers, runs, tables
from emporium.workspace import materialize, run_folder

EXPERIMENT = "retail_revenue_prediction"
# Instants at which the models are trained anew.
RETRAINING_INSTANTS = [dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (10, 11, 12)]
# Instants from which past forecasts are repeated, and how far they look ahead.
BACKTEST_CUTOFFS = [dt.datetime(2025, month, day, tzinfo=dt.timezone.utc) for month, day in ((10, 15), (11, 1), (11, 15))]
BACKTEST_HORIZON = dt.timedelta(days=14)
BACKTEST_SCHEMA = ("cutoff timestamp, Model string, train_users bigint, test_users bigint, RMSE double, MAE double, R2 double")


def _fit_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    train, test = training.train_test_split(feature_table(spark, data_dir))
    _, predictions = training.fit_predict(name, train, test)
    return predictions.select("user_id", "target_revenue", "prediction")


def fit_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit on scaled features; predictions for held-out users."""
    return _fit_scores(spark, data_dir, "Linear_Regression")


def fit_glr_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian GLM with identity link; predictions for held-out users."""
    return _fit_scores(spark, data_dir, "GLR_Regressor")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of depth at most 5; predictions for held-out users."""
    return _fit_scores(spark, data_dir, "Decision_Tree")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 10 trees; predictions for held-out users."""
    return _fit_scores(spark, data_dir, "Random_Forest")


def fit_gbt_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, 5 iterations; predictions for held-out users."""
    return _fit_scores(spark, data_dir, "GBT_Regressor")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of all five regressors on one split."""
    return training.compare_models(feature_table(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str, models: list[str]):
    return training.train_models(feature_table(spark, data_dir), models)


def tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature for the three tree models."""
    fitted, _ = _fitted(spark, data_dir, TREE_MODELS)
    return importance.tree_importance(spark, fitted)


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute standardised coefficients of the two linear models."""
    fitted, _ = _fitted(spark, data_dir, LINEAR_MODELS)
    return importance.coefficient_importance(spark, fitted)


def rank_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of all five models ranked within each model."""
    fitted, _ = _fitted(spark, data_dir, MODEL_NAMES)
    return importance.rank_importance(importance.importance_table(spark, fitted))


def save_models(table: DataFrame, root: str) -> None:
    """Fit the five models on the training users of a feature table and save them under ``root``."""
    train, _ = training.train_test_split(table)
    for name, model in training.fit_models(train).items():
        runs.save_model(model, root, name)


def score_saved(root: str, users: DataFrame) -> DataFrame:
    """Predictions of the five models saved under ``root`` for every row of ``users``."""
    return training.score({name: runs.load_model(root, name) for name in MODEL_NAMES}, users, ["user_id", "prediction"])


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the five fitted pipelines, load them back and score every user."""
    table = feature_table(spark, data_dir)
    root = run_folder(spark, "models")
    save_models(table, root)
    return score_saved(root, table)


def spend_forecast_job(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Forecast what every current customer spends after the data ends, and store the forecast.

    The models are loaded from ``models_path``; without it, they are first
    trained on the feature table and saved. They learned to look ahead from a
    history of a certain length, so each customer's features come from the
    latest stretch of that length. Customers who are new in it are scored too.
    """
    events = stored_silver(spark, data_dir)
    if models_path is None:
        models_path = run_folder(spark, "models")
        save_models(materialize(build_features(events)), models_path)
    path = run_folder(spark, "forecast")
    tables.write_table(score_saved(models_path, materialize(forecast_features(events))), path)
    return tables.read_layer(spark, path)


def train_and_record(spark: SparkSession, features_path: str, root: str, experiment: str = EXPERIMENT,
                     store: str | None = None, as_of: dt.datetime | None = None):
    """Train the five models on the saved feature table and record everything.

    Fails when the feature table is absent. Writes the comparison CSV (header,
    no index), appends one run record per model to ``store`` (by default a new
    one under ``root``), saves each pipeline as ``model_<Model>``, writes
    importance and residual tables per model, and returns the comparison read
    back from the CSV, the fitted pipelines and the held-out predictions.
    """
    table = layers.load_features(spark, features_path)
    fitted, predictions = training.train_models(table, MODEL_NAMES)
    predictions = materialize(predictions)
    results = training.error_metrics(predictions, ["Model"]).drop("n_rows")
    csv_path = f"{root}/results_csv"
    layers.export_results(results, csv_path)
    comparison = layers.load_results(spark, csv_path)
    runs.log_runs(comparison, experiment, store or f"{root}/runs", as_of)
    for name, model in fitted.items():
        runs.save_model(model, f"{root}/models", name)
    tables.write_table(importance.rank_importance(importance.importance_table(spark, fitted)),
                       f"{root}/importance")
    tables.write_table(diagnostics.residuals(predictions), f"{root}/residuals", partition_by=["Model"])
    return comparison, fitted, predictions


def train_compare_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Build and save the feature table, then train, compare and record the five models.

    Run records are appended to ``store``, so that it grows from job to job;
    without it they go into a new store.
    """
    root = run_folder(spark, "training")
    features_path = write_feature_table(spark, data_dir, f"{root}/feature_table")
    comparison, _, _ = train_and_record(spark, features_path, root, store=store)
    return comparison


def retraining_history_job(spark: SparkSession, data_dir: str, as_of: list[dt.datetime] | None = None,
                           store: str | None = None) -> DataFrame:
    """Train the five models on what had landed at each instant of ``as_of``, and return the records of all rounds.

    Each round builds Silver, the split and the features from records that had
    arrived by then, saves its models and appends to the one run store. An
    instant before there is anyone to train on or to test with gives no records. Messages
    are parsed once for all rounds.
    """
    root = run_folder(spark, "retraining")
    store = store or f"{root}/runs"
    silver = materialize(envelope.first_arrivals(tables.read_messages(spark, data_dir)))
    for instant in sorted(as_of or RETRAINING_INSTANTS):
        known = silver.where(F.col("first_arrival") <= F.lit(instant)).drop("first_arrival")
        here = f"{root}/{instant:%Y%m%dT%H%M%S%f}"
        layers.save_features(build_features(known), f"{here}/feature_table")
        if all(not part.isEmpty() for part in training.train_test_split(layers.load_features(spark, f"{here}/feature_table"))):
            train_and_record(spark, f"{here}/feature_table", here, store=store, as_of=instant)
    return runs.load_runs(spark, store).select("experiment", "as_of", "run_name", "model_type", "rmse", "mae", "r2")


def backtest_job(spark: SparkSession, data_dir: str, cutoffs: list[dt.datetime] | None = None,
                 horizon: dt.timedelta = BACKTEST_HORIZON) -> DataFrame:
    """Forecast from each of ``cutoffs`` the spend within ``horizon`` and compare it with what came.

    Models train on the users and spend known at the cutoff: features up to
    one ``horizon`` earlier, and the spend since. A cutoff with nobody to
    train on or to score gives no rows.
    """
    events = stored_silver(spark, data_dir)

    def table(cutoff: dt.datetime) -> DataFrame:
        return materialize(build_features(events.where(F.col("event_ts") < F.lit(cutoff + horizon)), cutoff=cutoff))

    results = []
    for cutoff in cutoffs or BACKTEST_CUTOFFS:
        train, test = table(cutoff - horizon), table(cutoff)
        train_users, test_users = train.count(), test.count()
        if train_users and test_users:
            metrics = training.error_metrics(training.score(training.fit_models(train), test), ["Model"])
            results.append(metrics.select(
                F.lit(cutoff).alias("cutoff"), "Model", F.lit(train_users).cast("long").alias("train_users"),
                F.lit(test_users).cast("long").alias("test_users"), "RMSE", "MAE", "R2"))
    if not results:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    return union_all(results)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far today's customers are from those the models learned from, per feature."""
    events = stored_silver(spark, data_dir)
    train, _ = training.train_test_split(build_features(events))
    return drift.feature_drift(train, forecast_features(events), FEATURE_COLUMNS)


def write_diagnostics(spark: SparkSession, predictions: DataFrame, fitted: dict, root: str) -> dict[str, str]:
    """Write every diagnostic table of the models' held-out predictions under ``root``."""
    resid = diagnostics.residuals(predictions)
    outputs = {
        "importance": importance.rank_importance(importance.importance_table(spark, fitted)),
        "residuals": resid,
        "actual_vs_predicted": predictions.select("Model", "target_revenue", "prediction"),
        "identity_line": diagnostics.identity_line(predictions, by="Model"),
        "residual_histogram": diagnostics.residual_histogram(resid, by="Model"),
        "residual_density": diagnostics.residual_density(resid, by="Model"),
    }
    paths = {}
    for name, frame in outputs.items():
        paths[name] = f"{root}/{name}"
        tables.write_table(frame, paths[name])
    return paths


def model_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five models and write their diagnostics as tables.

    Returns one row per diagnostic table and model: the table name, the
    model and the number of rows written for it.
    """
    fitted, predictions = _fitted(spark, data_dir, MODEL_NAMES)
    predictions = materialize(predictions)
    paths = write_diagnostics(spark, predictions, fitted, run_folder(spark, "diagnostics"))
    return union_all([
        tables.read_layer(spark, path).groupBy("Model").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table"), "Model", "row_count")
        for name, path in paths.items()
    ])
