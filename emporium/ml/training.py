"""Training and comparing the five regressors of future spend.

Every model is a ``Pipeline`` of ``VectorAssembler`` (the seven features
in fixed order), ``StandardScaler`` (centred and scaled on training rows
only) and the regressor, so a saved model carries its own feature
preparation. Rows are split into train and test by a hash of the user id,
which does not depend on partitioning or on the other rows.

Metrics are computed by one aggregate over the predictions of all models,
not by one evaluator pass per metric and model.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.schemas import ERROR_SCALE, FEATURE_COLUMNS, LABEL_COLUMN, MODEL_NAMES

SEED = 42
TRAIN_PERCENT = 80
RAW_FEATURES = "raw_features"
SCALED_FEATURES = "features"


def assembler(feature_cols: list[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """Pack the features, in order, into ``raw_features``; a null raises."""
    return VectorAssembler(inputCols=feature_cols, outputCol=RAW_FEATURES, handleInvalid="error")


def assemble_features(df: DataFrame, feature_cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add ``raw_features``, the features packed into one vector."""
    return assembler(feature_cols).transform(df)


def scaler() -> StandardScaler:
    """Centre and divide by the sample deviation; a constant feature becomes 0."""
    return StandardScaler(inputCol=RAW_FEATURES, outputCol=SCALED_FEATURES, withMean=True, withStd=True)


def keyed_split(user_col: str = "user_id", seed: int = SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """``'train'`` or ``'test'`` from the first 8 hex digits of ``md5('<seed>:' + user)``.

    The split depends on the user id alone, so it is the same on every run,
    with any partitioning, and for any subset of rows.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(user_col)))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100
    return F.when(bucket < train_percent, F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SEED, key: str | None = "user_id"):
    """Split rows into (train, test).

    With ``key`` (the default) the split is the repeatable hash of
    :func:`keyed_split`; with ``key=None`` it is ``randomSplit``, which
    depends on partitioning.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    percent = round(100 * weights[0] / sum(weights))
    labelled = df.withColumn("_split", keyed_split(key, seed, percent))
    train = labelled.where(F.col("_split") == "train").drop("_split")
    test = labelled.where(F.col("_split") == "test").drop("_split")
    return train, test


def regressor(name: str, seed: int = SEED):
    """The estimator behind a model name, with its fixed settings."""
    common = {"featuresCol": SCALED_FEATURES, "labelCol": LABEL_COLUMN}
    if name == "Linear_Regression":
        return LinearRegression(**common)
    if name == "Decision_Tree":
        return DecisionTreeRegressor(maxDepth=5, maxBins=32, impurity="variance", seed=seed, **common)
    if name == "Random_Forest":
        return RandomForestRegressor(numTrees=10, maxDepth=5, featureSubsetStrategy="onethird", seed=seed,
                                     **common)
    if name == "GBT_Regressor":
        return GBTRegressor(maxIter=5, stepSize=0.1, maxDepth=5, lossType="squared", seed=seed, **common)
    if name == "GLR_Regressor":
        return GeneralizedLinearRegression(family="gaussian", link="identity", **common)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def model_pipeline(name: str, feature_cols: list[str] = FEATURE_COLUMNS, seed: int = SEED) -> Pipeline:
    return Pipeline(stages=[assembler(feature_cols), scaler(), regressor(name, seed)])


def fit_predict(name: str, train: DataFrame, test: DataFrame,
                feature_cols: list[str] = FEATURE_COLUMNS) -> tuple[PipelineModel, DataFrame]:
    """Fit assembler, scaler and model on ``train``; score ``test``."""
    model = model_pipeline(name, feature_cols).fit(train)
    return model, model.transform(test)


def standardize(train: DataFrame, df: DataFrame, feature_cols: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """``df`` with ``features``: its features scaled by statistics of ``train`` only."""
    prep = Pipeline(stages=[assembler(feature_cols), scaler()]).fit(train)
    return prep.transform(df)


def error_metrics(predictions: DataFrame, by: list[str], label: str = LABEL_COLUMN,
                  prediction: str = "prediction", scale: float = ERROR_SCALE) -> DataFrame:
    """RMSE, MAE, R2 and rescaled errors per group, in one aggregate.

    ``R2 = 1 - SSE / SST`` with ``SST = n x var_pop(y)``; it is null when the
    label does not vary.
    """
    err = F.col(label) - F.col(prediction)
    stats = predictions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("MAE"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst"))
    return stats.select(
        *by,
        "n_rows",
        F.sqrt("_mse").alias("RMSE"),
        "MAE",
        r2.alias("R2"),
        (F.sqrt("_mse") * scale).alias("Real_RMSE"),
        (F.col("MAE") * scale).alias("Real_MAE"),
    )


def scored(name: str, predictions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    cols = keep or ["user_id", LABEL_COLUMN, "prediction"]
    return predictions.select(F.lit(name).alias("Model"), *cols)


def fit_models(train: DataFrame, models: list[str] = MODEL_NAMES,
               feature_cols: list[str] = FEATURE_COLUMNS) -> dict[str, PipelineModel]:
    """Fit every model on the rows of ``train``; return the pipelines by name.

    Assembly and scaling are fitted once on the training rows and shared:
    the scaled training rows are persisted for the fits, and each returned
    pipeline is that preparation followed by its model, the same stages a
    full ``Pipeline.fit`` would produce.
    """
    prep = Pipeline(stages=[assembler(feature_cols), scaler()]).fit(train)
    prepared = prep.transform(train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: PipelineModel(stages=[*prep.stages, regressor(name).fit(prepared)]) for name in models}
    finally:
        prepared.unpersist()


def score(fitted: dict[str, PipelineModel], users: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The predictions of all ``fitted`` models for ``users``, under each other, with the model's name."""
    return reduce(DataFrame.unionByName, [scored(name, model.transform(users), keep) for name, model in fitted.items()])


def train_models(features: DataFrame, models: list[str] = MODEL_NAMES,
                 feature_cols: list[str] = FEATURE_COLUMNS) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Fit every model on the keyed training split; return the fitted
    pipelines and the union of their test predictions
    (``Model, user_id, target_revenue, prediction``)."""
    train, test = train_test_split(features)
    fitted = fit_models(train, models, feature_cols)
    return fitted, score(fitted, test)


def compare_models(features: DataFrame, models: list[str] = MODEL_NAMES) -> DataFrame:
    """Held-out metrics per model on one split; no winner is picked."""
    _, predictions = train_models(features, models)
    return error_metrics(predictions, ["Model"]).drop("n_rows")


def comparison_long(results: DataFrame) -> DataFrame:
    """A model comparison in long form: one row per model and metric (RMSE, MAE, R2)."""
    return results.unpivot("Model", ["RMSE", "MAE", "R2"], "metric", "value")
