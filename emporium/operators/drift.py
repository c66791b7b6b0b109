"""Comparing the features of two groups of users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.scans import running_before


def feature_drift(train: DataFrame, current: DataFrame, feature_cols: list[str]) -> DataFrame:
    """How far ``current`` users are from ``train`` users, one row per feature.

    ``distance`` is the two-sample Kolmogorov-Smirnov statistic: the greatest
    difference, over all values, between the groups' shares of users up to that
    value. An empty group has a null mean and distance. Values are counted
    before they are put in order, and the running counts are carried over
    ranges of values, so no task sees a whole feature.
    """
    def counted(users: DataFrame, name: str, other: str) -> DataFrame:
        columns = users.select([F.col(c).cast("double").alias(c) for c in feature_cols])
        values = columns.unpivot([], feature_cols, "Feature", "value")
        return values.groupBy("Feature", "value").agg(F.count("*").alias(name)).withColumn(other, F.lit(0).cast("long"))

    both = counted(train, "of_train", "of_current").unionByName(counted(current, "of_current", "of_train"))
    values = both.groupBy("Feature", "value").agg(*[F.sum(c).alias(c) for c in ("of_train", "of_current")])
    placed = running_before(values, ["value"], {f"{c}_before": ("sum", c) for c in ("of_train", "of_current")}, group="Feature")
    up_to = placed.select("Feature", "value", "of_train", "of_current", *[
        (F.col(c) + F.coalesce(f"{c}_before", F.lit(0))).alias(f"{c}_up_to") for c in ("of_train", "of_current")])

    sizes = up_to.groupBy(F.col("Feature").alias("name")).agg(
        F.sum("of_train").alias("train_users"), F.sum("of_current").alias("current_users"),
        *[F.try_divide(F.sum(F.col("value") * F.col(c)), F.sum(c)).alias(mean)
          for c, mean in (("of_train", "train_mean"), ("of_current", "current_mean"))])
    shares = [F.try_divide(F.col(f"{c}_up_to"), F.col(users)) for c, users in (("of_train", "train_users"), ("of_current", "current_users"))]
    measured = up_to.join(sizes, F.col("Feature") == F.col("name")).groupBy(
        "Feature", "train_users", "current_users", "train_mean", "current_mean").agg(F.max(F.abs(shares[0] - shares[1])).alias("distance"))
    # A feature without any user still has its row.
    named = train.sparkSession.createDataFrame([(c,) for c in feature_cols], "Feature string")
    none = F.lit(0).cast("long")
    return named.join(measured, "Feature", "left").select(
        "Feature", F.coalesce("train_users", none).alias("train_users"), F.coalesce("current_users", none).alias("current_users"),
        "train_mean", "current_mean", "distance")
