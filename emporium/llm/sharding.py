"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.prefix import running_totals

# Bytes that a stored row takes besides its text.
ROW_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, shards: int, overhead: int = ROW_OVERHEAD) -> DataFrame:
    """Cut ``docs`` (``doc_id``, ``text``) into ``shards`` runs of nearly equal size.

    Documents are laid out by a hash of their text, then by id: a random
    order in which equal texts are neighbours and so share a shard, or
    neighbouring shards when there are many. Running byte totals place each
    document on one line of all bytes, which is cut at equal distances; a
    document goes where its middle lies. A shard thus misses its target by
    no more than the largest document.

    Returns ``doc_id``, ``size`` (bytes of the text plus ``overhead``),
    ``text_crc32``, ``shard`` from 0 and ``slot``, the gapless position in the
    shard. A null text counts as no bytes. Repeated rows are placed one by
    one. An empty table gives an empty result; with fewer documents than
    shards, some shards stay empty.
    """
    rows = docs.select(
        F.col("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("text_bytes"),
        F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(0)).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    ).withColumns({"size": F.col("text_bytes") + overhead, "one": F.lit(1).cast("long")})
    placed = running_totals(rows, ["text_hash", "doc_id"], ["size", "one"])

    # The last document's end is the length of the whole line.
    total = placed.agg(F.max(F.col("size_before") + F.col("size"))).first()[0] or 1
    middle = F.col("size_before") + F.col("size") / 2
    cut = placed.withColumn("shard", F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int"))
    # One row per shard, whatever the number of documents.
    starts = cut.groupBy("shard").agg(F.min("one_before").alias("shard_start"))
    return cut.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("one_before") - F.col("shard_start")).alias("slot")
    )
