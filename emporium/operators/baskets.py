"""Products that customers buy together, from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.scans import broadcast_if_small
from emporium.workspace import materialize

MIN_SUPPORT = 0.01


def bought_together(lines: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Ordered pairs of products that at least ``min_support`` of all baskets hold together.

    A basket is the set of products on the lines of one invoice with a positive
    quantity. ``support`` is the share of baskets with both products,
    ``confidence`` that share among baskets with ``item_a``, and ``lift`` how much
    more often than in all baskets ``item_b`` is found there. Without baskets there are no rows.

    A pair is never more frequent than either product, so rare products go
    before pairs are formed. What is left of a basket is at most the list of
    frequent products, however long the invoice.
    """
    sold = lines.where("quantity > 0").select("invoice", F.col("stock_code").alias("item")).dropna().distinct()
    sold = materialize(sold, "basket-items")
    baskets = sold.select("invoice").distinct().count()
    enough = lambda count: F.col(count) / F.lit(baskets) >= F.lit(min_support)

    frequent = sold.groupBy("item").agg(F.count("*").alias("holding")).where(enough("holding"))
    kept = sold.join(broadcast_if_small(frequent), "item")
    first = kept.select("invoice", F.col("item").alias("one"), F.col("holding").alias("with_one"))
    second = kept.select("invoice", F.col("item").alias("other"), F.col("holding").alias("with_other"))
    pairs = first.join(second, "invoice").where("one < other").groupBy("one", "other", "with_one", "with_other").agg(
        F.count("*").alias("baskets")).where(enough("baskets"))

    direction = lambda a, b: F.struct(
        F.col(a).alias("item_a"), F.col(b).alias("item_b"), F.col(f"with_{a}").alias("with_a"), F.col(f"with_{b}").alias("with_b"))
    confidence = F.col("baskets") / F.col("with_a")
    return pairs.select("baskets", F.inline(F.array(direction("one", "other"), direction("other", "one")))).select(
        "item_a", "item_b", "baskets", (F.col("baskets") / F.lit(baskets)).alias("support"), confidence.alias("confidence"),
        (F.col("baskets") * F.lit(float(baskets)) / (F.col("with_a") * F.col("with_b"))).alias("lift"))
