"""Invoice lines and order lines seen as Silver purchase events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timecols import utc_date, utc_instant
from emporium.schemas import AMOUNT_TYPE, PRICE_TYPE, SILVER_COLUMNS


def order_events(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Each order line as one purchase event of the order's customer.

    ``event_ts`` is the order date read as UTC, the item is the part, the
    quantity 1 and the amount the line's extended price to four decimals.
    Lines whose customer, date or part is missing drop; lines equal in all
    these fields count once. The join is a shuffle join on the order key
    with only the needed columns read.
    """
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate")
    li = lineitem.select("l_orderkey", "l_partkey", "l_extendedprice")
    joined = li.join(o, li.l_orderkey == o.o_orderkey)
    events = joined.where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & F.col("l_partkey").isNotNull()
    ).select(
        utc_instant("o_orderdate").alias("event_ts"),
        F.col("o_custkey").cast("string").alias("user_id"),
        F.lit("purchase").alias("event_type"),
        F.col("l_partkey").cast("string").alias("item_id"),
        F.lit(None).cast("string").alias("invoice"),
        F.col("l_partkey").cast("string").alias("stock_code"),
        F.lit(None).cast("string").alias("description"),
        F.lit(1).alias("quantity"),
        F.col("l_extendedprice").cast(PRICE_TYPE).alias("price"),
        F.col("l_extendedprice").cast(PRICE_TYPE).cast(AMOUNT_TYPE).alias("amount"),
    )
    return events.dropDuplicates().withColumn("event_date", utc_date("event_ts")).select(*SILVER_COLUMNS)
