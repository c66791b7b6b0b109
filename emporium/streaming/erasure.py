"""Erasing customers from every stored layer.

A set of layers is a landing area, Bronze streamed from it, Silver, Gold, the
feature table and the prediction log, all under one root. An erasure writes
the layers anew under another root, without the customers, and never touches the old
one: readers go on until they are pointed to the new root, and an erasure that
fails halfway has changed nothing. Whoever owns the old root removes it
afterwards; until then it still holds the customers.

The new landing area holds only what remains, and the new Bronze stream has a
checkpoint of its own. So a stream that starts there, resumed or from the very
beginning, cannot bring an erased record back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import envelope, features
from emporium.sources import landing, layers, tables
from emporium.streaming import backfill, gold_refresh
from emporium.streaming.medallion import MedallionPaths, read_layer_table, write_bronze


def of_customers(user: Column | str, users: list[str]) -> Column:
    """Whether ``user`` is exactly one of ``users``; never null."""
    column = F.col(user) if isinstance(user, str) else user
    return F.coalesce(column.isin(users), F.lit(False)) if users else F.lit(False)


def without_customers(records: DataFrame, users: list[str]) -> DataFrame:
    """Landed records that do not belong to ``users``.

    A message belongs to the user it names, even if Silver rejects it for
    another field. One that is not a JSON object names nobody for certain, so it goes if
    one of the ids occurs anywhere in it. An empty id is not searched for, as
    it would occur in every text. Records with a null value stay.
    """
    if not users:
        return records
    parsed = envelope.parse_envelope(records.select(F.struct(*records.columns).alias("record"), "value"))
    ids = F.array(*[F.lit(user) for user in users if user]).cast("array<string>")
    mentioned = F.exists(ids, lambda user: F.contains("value", user))
    gone = F.when(F.col("parse_ok"), of_customers("user_id", users)).otherwise(F.coalesce(mentioned, F.lit(False)))
    return parsed.where(~gone).select("record.*")


def create_layers(records: DataFrame, silver: DataFrame, predictions: DataFrame, root: str) -> MedallionPaths:
    """Write all layers under the unused folder ``root``: ``records`` land there and are streamed into Bronze."""
    spark, paths = records.sparkSession, MedallionPaths(root)
    landing.publish_messages(records, paths.table("landing"), fmt="parquet")
    resume_bronze(spark, paths)
    backfill.create_silver(silver, paths.table("silver"))
    gold_refresh.create_gold(spark, paths.table("silver"), paths.table("gold"))
    events = layers.read_silver(spark, paths.table("silver"))
    layers.save_features(features.build_feature_table(events), paths.table("feature_table"))
    predictions.write.parquet(paths.table("predictions"))
    return paths


def resume_bronze(spark: SparkSession, paths: MedallionPaths) -> None:
    """Take what has landed since the last time into Bronze."""
    write_bronze(spark, paths.table("landing"), paths).awaitTermination()


def read_layers(spark: SparkSession, paths: MedallionPaths) -> dict[str, DataFrame]:
    """The five layers by name, rows merged into Silver and Gold included."""
    return {
        "bronze": read_layer_table(spark, paths, "bronze"),
        "silver": backfill.read_silver_table(spark, paths.table("silver")),
        "gold": gold_refresh.read_gold_table(spark, paths.table("gold")),
        "feature_table": layers.load_features(spark, paths.table("feature_table")),
        "predictions": tables.read_layer(spark, paths.table("predictions")),
    }


def erase_customers(spark: SparkSession, paths: MedallionPaths, users: list[str], root: str) -> MedallionPaths:
    """Write the layers at ``paths`` anew under the unused folder ``root``, without ``users``.

    Silver rows name their user, so Silver is filtered as it is stored, not
    parsed again. Gold and the feature table are computed from what remains; the
    split between history and future may move with it.
    """
    stored = read_layers(spark, paths)
    return create_layers(
        without_customers(stored["bronze"], users),
        *[stored[layer].where(~of_customers("user_id", users)) for layer in ("silver", "predictions")],
        root,
    )
