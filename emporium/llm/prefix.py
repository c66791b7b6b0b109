"""Running totals over a whole table without one task seeing all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.workspace import materialize


def running_totals(df: DataFrame, order: list[str], sums: list[str], group: str | None = None) -> DataFrame:
    """``df`` with ``<name>_before``: the sum of ``name`` over all earlier rows, for each of ``sums``.

    Rows are range-partitioned by ``group`` and ``order`` and stored once, so
    that both passes below see the same ranges even after a lost executor.
    The first pass sums each range; the totals of earlier ranges (one row per
    range and group) are then added to the running sums inside each range.
    With ``group``, totals start anew in each group; a null is a group too.

    Rows equal in all of ``order`` come in any order among themselves.
    """
    keys = [group] if group else []
    ranged = df.repartitionByRange(*[F.col(c) for c in keys + order])
    stored = materialize(ranged.withColumn("_range", F.spark_partition_id()), "ranges")

    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = stored.groupBy("_range", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    offsets = per_range.select(
        F.col("_range").alias("_at"),
        *[F.col(k).alias("_group") for k in keys],
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}_offset") for c in sums],
    )
    same = F.col("_range") == F.col("_at")
    if group:
        same &= F.col(group).eqNullSafe(F.col("_group"))

    inside = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = stored.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in sums})
    total = {f"{c}_before": F.col(f"{c}_before") + F.col(f"_{c}_offset") for c in sums}
    return local.join(offsets, same).withColumns(total).select(*df.columns, *total)
