"""Run records and saved models.

A run record holds the experiment, run name, model type and the three
held-out metrics of one training run; records are appended to a Parquet
table so later runs can be compared with earlier ones. Fitted pipelines
are saved with MLlib's own writer and loaded back for batch scoring.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = ("run_id string, experiment string, run_name string, model_type string, status string, "
              "logged_ts timestamp, as_of timestamp, rmse double, mae double, r2 double")


def log_runs(results: DataFrame, experiment: str, path: str, as_of: dt.datetime | None = None) -> None:
    """Append one FINISHED run record per row of a model comparison to the store at ``path``.

    Records of earlier runs stay as they are. ``as_of`` is the instant up to
    which the run knew the data, if it did not know all of it.
    """
    records = results.select(
        F.expr("uuid()").alias("run_id"),
        F.lit(experiment).alias("experiment"),
        F.col("Model").alias("run_name"),
        F.col("Model").alias("model_type"),
        F.lit("FINISHED").alias("status"),
        F.current_timestamp().alias("logged_ts"),
        F.lit(as_of).cast("timestamp").alias("as_of"),
        F.col("RMSE").alias("rmse"),
        F.col("MAE").alias("mae"),
        F.col("R2").alias("r2"),
    )
    records.write.mode("append").parquet(path)


def load_runs(spark: SparkSession, path: str) -> DataFrame:
    """All records of a store; those written before a field existed have null there."""
    return spark.read.schema(RUN_SCHEMA).parquet(path)


def model_path(root: str, name: str) -> str:
    return os.path.join(root, f"model_{name}")


def save_model(model: PipelineModel, root: str, name: str) -> str:
    """Save a fitted pipeline as ``model_<name>`` under ``root``."""
    path = model_path(root, name)
    model.write().overwrite().save(path)
    return path


def load_model(root: str, name: str) -> PipelineModel:
    return PipelineModel.load(model_path(root, name))
