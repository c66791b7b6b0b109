"""Diagnostics laws: metric values on a small case, the capped scatter sample, density."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.ml.training import error_metrics
from emporium.operators import diagnostics
from emporium.plans import tracking


def test_metrics_small_case(spark):
    # Made-up actual and predicted values for the test.
    preds = spark.createDataFrame([("r", 1.0, 1.0), ("r", 2.0, 2.0), ("r", 3.0, 4.0), ("r", 4.0, 3.0)],
                                  "run_id string, target_revenue double, prediction double")
    m = error_metrics(preds, ["run_id"]).first()
    assert m.RMSE == pytest.approx(0.707107, abs=1e-6) and m.MAE == pytest.approx(0.5)
    assert m.R2 == pytest.approx(0.6) and m.Real_RMSE == pytest.approx(25.102291, abs=1e-6)
    assert m.Real_MAE == pytest.approx(17.75)
    resid = [r.residual for r in diagnostics.residuals(preds).orderBy("target_revenue").collect()]
    assert resid == [0.0, 0.0, -1.0, 1.0]


def test_r2_null_for_constant_label(spark):
    # Made-up predictions of a constant label.
    preds = spark.createDataFrame([("r", 2.0, 1.0), ("r", 2.0, 3.0)], "run_id string, target_revenue double, prediction double")
    assert error_metrics(preds, ["run_id"]).first().R2 is None


def test_metrics_laws(spark):
    for row in tracking.regression_metrics(spark, data_dir("odd")).collect():
        assert row.RMSE >= row.MAE >= 0
        assert row.R2 is None or row.R2 <= 1


def test_scatter_sample_is_capped_and_repeatable(spark):
    clean = tracking.clean_predictions(spark, data_dir("sf0.1"))
    sizes = {r.run_id: r.n for r in clean.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    first = diagnostics.actual_vs_predicted(clean)
    got = {r.run_id: r.n for r in first.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: min(v, 5000) for k, v in sizes.items()}
    assert any(v > 5000 for v in sizes.values())
    again = diagnostics.actual_vs_predicted(clean.repartition(3))
    assert sorted(first.collect()) == sorted(again.collect())
    picked = first.exceptAll(clean.select("run_id", "target_revenue", "prediction"))
    assert picked.count() == 0


def test_density_positive_and_on_grid(spark):
    dens = tracking.residual_density(spark, data_dir("odd"))
    rows = dens.collect()
    assert rows and all(r.density > 0 for r in rows)
    per_run = dens.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.min("point").alias("lo"),
                                         F.max("point").alias("hi")).collect()
    assert all((r.n, r.lo, r.hi) == (200, 0, 199) for r in per_run)


def test_histogram_sums_to_rows(spark):
    hist = tracking.residual_histogram(spark, data_dir("odd")).groupBy("run_id").agg(F.sum("row_count").alias("n"))
    metrics = tracking.regression_metrics(spark, data_dir("odd")).select("run_id", "n_rows")
    joined = hist.join(metrics, "run_id")
    assert joined.count() == metrics.count()
    assert joined.where(F.col("n") != F.col("n_rows")).count() == 0


def test_density_in_parts_matches_direct_sums(spark, monkeypatch):
    monkeypatch.setattr(diagnostics, "RESIDUALS_PER_PART", 10)
    # Made-up residuals: one run large enough for several parts, one small.
    rng = np.random.default_rng(5)
    runs = {"large": rng.normal(size=95), "small": rng.normal(size=3)}
    rows = [(run, i, float(v)) for run, values in runs.items() for i, v in enumerate(values)]
    found = diagnostics.residual_density(spark.createDataFrame(rows, "run_id string, id int, residual double"))
    assert "hashpartitioning(run_id#" in (plan := found._jdf.queryExecution().toString()) and "_part#" in plan
    density = {(r.run_id, r.point): r.density for r in found.collect()}
    assert len(density) == 400
    for run, values in runs.items():
        h = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(values.min(), values.max(), 200)
        direct = np.exp(-0.5 * ((grid[:, None] - values) / h) ** 2).sum(axis=1) / (len(values) * h * np.sqrt(2 * np.pi))
        assert [density[run, k] for k in range(200)] == pytest.approx(direct)
