"""SimHash: documents whose fingerprints differ in at most two bits, and what such links connect."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.near_dups import classes
from emporium.workspace import materialize

SHINGLE_WORDS = 3
SEED = 42
# Fingerprints are linked up to twice this many differing bits.
HALF_RADIUS = 1
# Shingles whose bits are counted at once.
PART = 1 << 16


def fingerprint(text: bytes) -> int:
    """The 64-bit SimHash of UTF-8 ``text``: each bit that over half the hashes of its three-word shingles have.

    Words stand between ASCII white space, and A-Z are lower-cased. Shorter
    texts are one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - SHINGLE_WORDS + 1)]
    ends = ends[min(SHINGLE_WORDS, len(words)) - 1:]
    counts = np.zeros(64, np.int64)
    for k in range(0, len(starts), PART):
        spans = zip(starts[k:k + PART].tolist(), ends[k:k + PART].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"") for text in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])


def close_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all different ``print`` values within twice ``HALF_RADIUS`` bits of each other.

    Each print meets the others at every value within half the radius of it.
    Two prints are close exactly if they meet somewhere. All that meet at one
    value are close to each other, so each is linked only to the least of
    them. A value has at most 65 prints around it.
    """
    flips = [sum(1 << bit for bit in bits) for k in range(HALF_RADIUS + 1) for bits in combinations(range(64), k)]
    signed = np.array(flips, np.uint64).view(np.int64).tolist()
    near = prints.select("print", F.explode(F.array(*map(F.lit, signed))).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("variant"))
    met = near.select(F.min("print").over(Window.partitionBy("variant")).alias("a"), F.col("print").alias("b"))
    different = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return met.where((F.col("a") != F.col("b")) & (different <= 2 * HALF_RADIUS)).distinct()


def simhash_components(docs: DataFrame) -> DataFrame:
    """Components of ``docs`` (``doc_id``, ``text``) whose SimHash fingerprints are linked.

    Fingerprints link at two or fewer differing bits. Returns for every row
    ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least id
    that links reach from it. Null texts and texts without words have
    fingerprint 0 and link like any other. Rows that share an id count
    separately; a null id is never the least.
    """
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    prints = materialize(rows.mapInArrow(_fingerprints, f"doc_id {doc_id}, print bigint"), "fingerprints")
    firsts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = materialize(close_prints(firsts), "links")
    known = firsts.withColumn("class", F.col("print"))
    if not links.isEmpty():
        known = firsts.join(classes(links), F.col("print") == F.col("node"), "left").select(
            "print", "first", F.coalesce("class", "print").alias("class"))
    least = known.groupBy("class").agg(F.min("first").alias("component_id"))
    found = known.join(least, "class").select("print", "component_id")
    return prints.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
