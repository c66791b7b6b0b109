"""Reports over the tracking store: the prediction log (``scored_users``),
logged runs (``model_runs``) and experiments.

The SQL constants give the same results in DuckDB over the input tables;
the scatter sample has none, since which rows it keeps is a choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import diagnostics, runs
from emporium.sources import layers, tables
from emporium.workspace import run_folder

CLEAN_SQL = "(SELECT DISTINCT * FROM scored_users WHERE prediction IS NOT NULL) c"
RESID_SQL = f"(SELECT *, target_revenue - prediction AS residual FROM {CLEAN_SQL}) r"

REGRESSION_METRICS_SQL = f"""
SELECT run_id, n_rows, sqrt(mse) AS RMSE, mae AS MAE,
       CASE WHEN sst <> 0 THEN 1 - sse / sst END AS R2, 35.5 * sqrt(mse) AS Real_RMSE, 35.5 * mae AS Real_MAE
FROM (
  SELECT run_id, CAST(COUNT(*) AS BIGINT) AS n_rows, AVG(residual * residual) AS mse, AVG(abs(residual)) AS mae,
         SUM(residual * residual) AS sse, VAR_POP(target_revenue) * COUNT(*) AS sst
  FROM {RESID_SQL} GROUP BY run_id
) m
"""

RESIDUALS_SQL = f"SELECT run_id, user_id, target_revenue, prediction, residual FROM {RESID_SQL}"

IDENTITY_LINE_SQL = f"""
SELECT run_id, MIN(target_revenue) AS line_min, MAX(target_revenue) AS line_max FROM {CLEAN_SQL} GROUP BY run_id
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH v AS (SELECT run_id, residual FROM {RESID_SQL}),
b AS (SELECT run_id, MIN(residual) AS lo, MAX(residual) AS hi FROM v GROUP BY run_id),
g AS (
  SELECT run_id, CAST(k AS INTEGER) AS bin, lo, hi,
         CASE WHEN lo = hi THEN lo ELSE lo + (k - 1) * ((hi - lo) / 20) END AS bin_low,
         CASE WHEN lo = hi THEN lo ELSE lo + k * ((hi - lo) / 20) END AS bin_high
  FROM b, range(1, 21) t(k) WHERE lo <> hi OR k = 1
)
SELECT g.run_id, bin, bin_low, bin_high, CAST(COUNT(v.residual) AS BIGINT) AS row_count
FROM g LEFT JOIN v ON v.run_id = g.run_id AND (g.lo = g.hi OR (v.residual >= g.bin_low
     AND (v.residual < g.bin_high OR (g.bin = 20 AND v.residual = g.hi))))
GROUP BY g.run_id, bin, bin_low, bin_high
"""

RESIDUAL_DENSITY_SQL = f"""
WITH v AS (SELECT run_id, residual FROM {RESID_SQL}),
s AS (
  SELECT run_id, COUNT(*) AS n, MIN(residual) AS lo, MAX(residual) AS hi,
         STDDEV_SAMP(residual) * pow(COUNT(*), -0.2) AS h
  FROM v GROUP BY run_id HAVING COUNT(*) >= 2 AND STDDEV_SAMP(residual) * pow(COUNT(*), -0.2) > 0
),
g AS (SELECT run_id, CAST(k AS INTEGER) AS point, lo + k * (hi - lo) / 199 AS x, n, h FROM s, range(0, 200) t(k))
SELECT g.run_id, point, x,
       SUM(exp(-0.5 * ((x - v.residual) / h) * ((x - v.residual) / h)) / sqrt(2 * pi())) / (n * h) AS density
FROM g JOIN v ON v.run_id = g.run_id
GROUP BY g.run_id, point, x, n, h
"""

METRICS_LONG_SQL = """
SELECT run_id, model_type AS Model, m.metric, CASE m.metric WHEN 'RMSE' THEN rmse WHEN 'MAE' THEN mae ELSE r2 END AS value
FROM model_runs, (VALUES ('RMSE'), ('MAE'), ('R2')) m(metric)
WHERE status = 'FINISHED'
"""

AVAILABLE_MODELS_SQL = """
SELECT model_type AS Model, CAST(COUNT(*) AS BIGINT) AS finished_runs
FROM model_runs WHERE status = 'FINISHED' AND model_type IS NOT NULL GROUP BY 1
"""

MODEL_DETAILS_SQL = """
SELECT r.run_id, e.name AS experiment, r.run_name, r.end_ts, r.rmse, r.mae, r.r2
FROM model_runs r LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
WHERE r.model_type = 'Random_Forest' AND r.status = 'FINISHED'
"""

RUN_HISTORY_SQL = """
SELECT r.run_id, e.name AS experiment, e.lifecycle_stage, r.run_name, r.model_type, r.status,
       r.start_ts, r.end_ts, r.rmse, r.mae, r.r2
FROM model_runs r LEFT JOIN experiments e ON r.experiment_id = e.experiment_id
"""

LATEST_MODEL_COMPARISON_SQL = """
SELECT model_type AS Model, rmse AS RMSE, mae AS MAE, r2 AS R2, 35.5 * rmse AS Real_RMSE, 35.5 * mae AS Real_MAE
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_type ORDER BY end_ts DESC NULLS LAST, run_id DESC) AS rk
  FROM model_runs WHERE experiment_id = 1 AND status = 'FINISHED' AND model_type IS NOT NULL
) r WHERE rk = 1
"""

DEFAULT_MODEL = "Random_Forest"
DEFAULT_EXPERIMENT_ID = 1


def clean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.clean_predictions(tables.read_table(spark, data_dir, "scored_users"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error metrics per run from the prediction log."""
    return diagnostics.regression_metrics(clean_predictions(spark, data_dir), ["run_id"])


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual of every logged prediction."""
    return diagnostics.residuals(clean_predictions(spark, data_dir)).select(
        "run_id", "user_id", "target_revenue", "prediction", "residual")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 5,000 actual and predicted pairs per run, for a scatter plot."""
    return diagnostics.actual_vs_predicted(clean_predictions(spark, data_dir))


def identity_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest actual value per run."""
    return diagnostics.identity_line(clean_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual counts per run in 20 equal-width bins."""
    return diagnostics.residual_histogram(diagnostics.residuals(clean_predictions(spark, data_dir)))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the residuals per run on 200 points."""
    return diagnostics.residual_density(diagnostics.residuals(clean_predictions(spark, data_dir)))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "model_runs")


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "experiments")


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished runs' metrics in long form."""
    return runs.metrics_long(model_runs(spark, data_dir))


def available_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model types with finished runs."""
    return runs.available_models(model_runs(spark, data_dir))


def model_details(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """One model type's finished runs with metrics and experiment."""
    return runs.model_details(model_runs(spark, data_dir), experiments(spark, data_dir), model)


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged run with its experiment."""
    return runs.run_history(model_runs(spark, data_dir), experiments(spark, data_dir))


def latest_model_comparison(spark: SparkSession, data_dir: str,
                            experiment_id: int = DEFAULT_EXPERIMENT_ID) -> DataFrame:
    """Each model type's latest finished run, exported as CSV and read back."""
    comparison = runs.latest_comparison(model_runs(spark, data_dir), experiment_id)
    path = run_folder(spark, "comparison-csv")
    layers.export_results(comparison, path)
    return layers.load_results(spark, path)
