"""Model laws: least squares against NumPy, tree bounds, importances, saved models."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.ml import training
from emporium.plans import features as feature_plans
from emporium.schemas import FEATURE_COLUMNS, MODEL_NAMES
from emporium.sources import runs


@pytest.fixture(scope="module")
def table(spark):
    return feature_plans.feature_table(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def trained(table):
    return training.train_models(table, MODEL_NAMES)


def _split(table):
    rows = table.withColumn("split", training.keyed_split()).collect()
    train = [r for r in rows if r.split == "train"]
    test = [r for r in rows if r.split == "test"]
    return train, test


def test_linear_models_match_numpy_least_squares(table, trained):
    train, test = _split(table)
    x = np.array([[r[c] for c in FEATURE_COLUMNS] for r in train], dtype=float)
    mean, sd = x.mean(axis=0), x.std(axis=0, ddof=1)
    sd[sd == 0] = np.inf
    design = np.column_stack([np.ones(len(train)), (x - mean) / sd])
    coef, *_ = np.linalg.lstsq(design, np.array([r.target_revenue for r in train]), rcond=None)
    xt = np.array([[r[c] for c in FEATURE_COLUMNS] for r in test], dtype=float)
    expected = {r.user_id: p for r, p in zip(test, np.column_stack([np.ones(len(test)), (xt - mean) / sd]) @ coef)}
    _, predictions = trained
    for name in ("Linear_Regression", "GLR_Regressor"):
        got = {r.user_id: r.prediction for r in predictions.where(F.col("Model") == name).collect()}
        assert set(got) == set(expected)
        scale = max(1.0, max(abs(v) for v in expected.values()))
        assert max(abs(got[k] - expected[k]) for k in got) <= 1e-6 * scale


def test_tree_predictions_within_training_range(table, trained):
    train, _ = _split(table)
    lo, hi = min(r.target_revenue for r in train), max(r.target_revenue for r in train)
    _, predictions = trained
    trees = predictions.where(F.col("Model").isin("Decision_Tree", "Random_Forest")).collect()
    assert all(lo - 1e-9 <= r.prediction <= hi + 1e-9 for r in trees)
    tree_values = {r.prediction for r in trees if r.Model == "Decision_Tree"}
    assert len(tree_values) <= 32


def test_compare_models_laws(trained):
    _, predictions = trained
    rows = training.error_metrics(predictions, ["Model"]).collect()
    assert sorted(r.Model for r in rows) == sorted(MODEL_NAMES)
    for r in rows:
        assert r.RMSE >= r.MAE >= 0 and (r.R2 is None or r.R2 <= 1)
        assert r.Real_RMSE == pytest.approx(35.5 * r.RMSE)


def test_saved_models_score_the_same(spark, table, trained, tmp_path):
    fitted, _ = trained
    for name in ("Linear_Regression", "Random_Forest"):
        runs.save_model(fitted[name], str(tmp_path), name)
        before = fitted[name].transform(table).select("user_id", "prediction")
        after = runs.load_model(str(tmp_path), name).transform(table).select("user_id", "prediction")
        assert sorted(before.collect()) == sorted(after.collect())


def test_scaler_ignores_test_rows(spark, table):
    labelled = table.withColumn("split", training.keyed_split())
    train = labelled.where("split = 'train'")
    changed = labelled.withColumn("total_interactions", F.when(F.col("split") == "test", F.lit(10**6))
                                  .otherwise(F.col("total_interactions")))
    a = training.standardize(train, labelled).where("split = 'train'")
    b = training.standardize(changed.where("split = 'train'"), changed).where("split = 'train'")
    left = a.select("user_id", vector_to_array("features").alias("f")).collect()
    right = b.select("user_id", vector_to_array("features").alias("f")).collect()
    assert sorted(left) == sorted(right)


def test_keyed_split_ignores_partitioning(table):
    one = table.coalesce(1).select("user_id", training.keyed_split().alias("s"))
    many = table.repartition(7).select("user_id", training.keyed_split().alias("s"))
    assert sorted(one.collect()) == sorted(many.collect())


def test_null_feature_is_an_error(spark):
    # A made-up feature row with a missing value.
    bad = spark.createDataFrame([("u", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                "user_id string, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
                                + ", target_revenue double")
    with pytest.raises(Exception):
        training.assemble_features(bad).collect()
