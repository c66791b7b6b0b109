"""Residual diagnostics of logged predictions, per run, as tables.

What a plotting library would compute on one machine from a sample is
computed here over every row on the executors: metrics, the identity
line, histogram counts and the kernel density estimate. Only the scatter
pairs are capped, by an exact choice of the rows with the least hashes, for
which only a small part of a large run is put in order.
Per-run statistics joined back to the rows are broadcast only after their
row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.stats import gaussian_kernel
from emporium.ml.training import error_metrics
from emporium.operators.profiles import equal_width_histogram
from emporium.operators.scans import broadcast_if_small, first_by_hash
from emporium.schemas import ERROR_SCALE

SCATTER_LIMIT = 5000
DENSITY_POINTS = 200
# About how many residuals of one group a task adds up at all grid points.
RESIDUALS_PER_PART = 100_000
HISTOGRAM_BINS = 20


def clean_predictions(scored: DataFrame) -> DataFrame:
    """Logged predictions that count: null predictions out, exact repeats once."""
    return scored.where(F.col("prediction").isNotNull()).dropDuplicates()


def residuals(predictions: DataFrame, label: str = "target_revenue", prediction: str = "prediction") -> DataFrame:
    """Add ``residual = actual - predicted`` (positive when under-predicted)."""
    return predictions.withColumn("residual", F.col(label) - F.col(prediction))


def regression_metrics(predictions: DataFrame, by: list[str], scale: float = ERROR_SCALE) -> DataFrame:
    """Rows used, RMSE, MAE, R2 and rescaled errors per group."""
    return error_metrics(predictions, by, scale=scale)


def actual_vs_predicted(predictions: DataFrame, by: str = "run_id", n: int = SCATTER_LIMIT) -> DataFrame:
    """At most ``n`` (actual, predicted) pairs per group, the same rows on every run."""
    return first_by_hash(predictions, by, n).select(by, "target_revenue", "prediction")


def identity_line(predictions: DataFrame, by: str = "run_id", label: str = "target_revenue") -> DataFrame:
    """Ends of the perfect-prediction line: least and greatest actual value."""
    return predictions.groupBy(by).agg(F.min(label).alias("line_min"), F.max(label).alias("line_max"))


def residual_histogram(resid: DataFrame, by: str = "run_id", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Residual counts per group in ``bins`` equal-width bins, empty bins included."""
    return equal_width_histogram(resid, "residual", bins, by=[by], count_name="row_count")


def residual_density(resid: DataFrame, by: str = "run_id", points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of the residuals per group on ``points`` grid points.

    Bandwidth ``h = s n^(-1/5)`` (Scott's rule, ``s`` the sample standard
    deviation). Groups with fewer than two rows or ``h = 0`` give no rows.
    Every residual adds its kernel value at each grid point. The residuals of a
    group meet first, a large group's in several parts, so what is shuffled is
    each residual once and ``points`` sums per part, not ``points`` values per residual.
    """
    stats = resid.groupBy(by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("residual").alias("_s"),
        F.min("residual").alias("_lo"),
        F.max("residual").alias("_hi"),
    )
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    stats = broadcast_if_small(stats.where((F.col("_n") >= 2) & (F.col("_h") > 0)))
    grid_x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / (points - 1)
    spread = (
        resid.select(by, "residual", F.xxhash64(*resid.columns).alias("_hash"))
        .join(stats, by)
        .withColumn("_part", F.pmod("_hash", F.ceil(F.col("_n") / RESIDUALS_PER_PART)))
        .drop("_hash")
        .repartition(by, "_part")
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", grid_x)
    )
    per_part = spread.groupBy(by, "_part", "point", "x", "_n", "_h").agg(
        F.sum(gaussian_kernel((F.col("x") - F.col("residual")) / F.col("_h"))).alias("_k")
    )
    summed = per_part.groupBy(by, "point", "x", "_n", "_h").agg(F.sum("_k").alias("_k"))
    return summed.select(
        by, "point", "x", (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density")
    )
