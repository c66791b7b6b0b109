"""Views of the run-tracking store: logged training runs and their experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.schemas import ERROR_SCALE

METRICS = [("RMSE", "rmse"), ("MAE", "mae"), ("R2", "r2")]


def finished(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == F.lit("FINISHED"))


def with_experiment(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Runs with their experiment's name and lifecycle stage (null when unknown)."""
    exp = experiments.select(
        "experiment_id", F.col("name").alias("experiment"), "lifecycle_stage"
    )
    return runs.join(exp, "experiment_id", "left")


def metrics_long(runs: DataFrame) -> DataFrame:
    """One row per finished run and metric; null metrics keep their row."""
    pairs = ", ".join(f"'{label}', CAST({col} AS DOUBLE)" for label, col in METRICS)
    return finished(runs).selectExpr(
        "run_id", "model_type AS Model", f"stack({len(METRICS)}, {pairs}) AS (metric, value)"
    )


def available_models(runs: DataFrame) -> DataFrame:
    """Model types with finished runs, and how many."""
    done = finished(runs).where(F.col("model_type").isNotNull())
    return done.groupBy(F.col("model_type").alias("Model")).agg(F.count(F.lit(1)).alias("finished_runs"))


def model_details(runs: DataFrame, experiments: DataFrame, model: str) -> DataFrame:
    """One model type's finished runs with metrics and experiment name."""
    chosen = finished(runs).where(F.col("model_type") == F.lit(model))
    return with_experiment(chosen, experiments).select(
        "run_id", "experiment", "run_name", "end_ts", "rmse", "mae", "r2"
    )


def run_history(runs: DataFrame, experiments: DataFrame) -> DataFrame:
    """Every logged run, any status, with its experiment."""
    return with_experiment(runs, experiments).select(
        "run_id", "experiment", "lifecycle_stage", "run_name", "model_type", "status",
        "start_ts", "end_ts", "rmse", "mae", "r2",
    )


def latest_comparison(runs: DataFrame, experiment_id: int, scale: float = ERROR_SCALE) -> DataFrame:
    """Per model type, the latest finished run of one experiment as a comparison row.

    Latest is the greatest ``end_ts``, ties by the greatest ``run_id``. The
    ranking is a top-1 per model type, planned as a group limit.
    """
    chosen = finished(runs).where(
        (F.col("experiment_id") == F.lit(experiment_id)) & F.col("model_type").isNotNull()
    )
    order = Window.partitionBy("model_type").orderBy(F.desc_nulls_last("end_ts"), F.desc("run_id"))
    latest = chosen.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return latest.select(
        F.col("model_type").alias("Model"),
        F.col("rmse").alias("RMSE"),
        F.col("mae").alias("MAE"),
        F.col("r2").alias("R2"),
        (F.col("rmse") * scale).alias("Real_RMSE"),
        (F.col("mae") * scale).alias("Real_MAE"),
    )
