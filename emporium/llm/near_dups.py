"""Near duplicates: documents whose five-word runs overlap by 0.8 or more."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from emporium.llm.bag_minhash import mix, signatures
from emporium.llm.text_bytes import text_parts
from emporium.workspace import materialize

WORDS = 5
SIMILARITY = 0.8
# 24 bands of 5: two texts with a similarity of 0.8 share a band with a
# probability of 0.9999, with 0.9 all but surely.
BANDS, BAND_ROWS = 24, 5
# Texts of a band that all others in it are compared with at first.
CENTRES = 8
# How far chance may raise a text's rank among the possible centres.
CHANCE = 0.3
# Similar texts share this part of their added sizes, at least.
SHARED = SIMILARITY / (1 + SIMILARITY)
# Places of the table that says how common an element is; elements may share one.
COUNTERS = 1 << 21

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and a hash of every run of five words; a shorter text is one run.

    Words stand between ASCII white space; the case of A-Z doesn't matter.
    """
    codes = _BYTE[data]
    filled = codes != 0
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = filled[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    # A word is a polynomial of its bytes; dividing by the power of its place makes it the same everywhere.
    words = np.add.reduceat(codes * _powers(_BASE, len(data)), starts) * _powers(_INVERSE, len(data))[starts]
    words = mix(words)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.searchsorted(text, text, "right")
    at = np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        inside = at + k < ends
        runs[inside] += mix(words[at[inside] + k] + np.uint64(k))
    begin = np.searchsorted(text, text, "left")
    whole = (at + WORDS <= ends) | (at == begin)
    return text[whole], mix(runs[whole])


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_parts(batch.column("text")):
            texts = len(offsets) - 1
            text, runs = word_runs(data, offsets)
            # Runs of one text side by side, 40 bits each, with how often they occur.
            keys, counts = np.unique(text.astype(np.uint64) << np.uint64(40) | runs >> np.uint64(24), return_counts=True)
            text = (keys >> np.uint64(40)).astype(np.int64)
            runs = keys & np.uint64((1 << 40) - 1)
            times = signatures(text, mix(runs), counts, texts, BANDS * BAND_ROWS).astype(np.float32).view(np.uint32)
            rows = times.reshape(texts, BANDS, BAND_ROWS).astype(np.uint64)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :] + np.zeros((texts, 1), np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + rows[:, :, k])

            # The multiset as a set: the second of equal runs is another element than the first.
            owner = np.repeat(np.arange(len(runs)), counts)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = mix(runs[owner] + (nth.astype(np.uint64) << np.uint64(40)))
            bounds = np.searchsorted(text[owner], np.arange(texts + 1))
            short = elements.astype(np.uint32)
            content = []
            for a, b in zip(bounds, bounds[1:]):
                own = elements[a:b]
                content.append(None if a == b else np.array([own.sum(), mix(own ^ np.uint64(b - a)).sum()]).tobytes())
            yield pa.record_batch([
                batch.column("doc_id").slice(first, texts),
                pa.array(content, pa.binary()),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                pa.array([short[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
            ], ["doc_id", "content", "bands", "elements"])


def overlap(a: bytes, b: bytes) -> float:
    """Jaccard similarity of two sets of 32-bit elements."""
    x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return 0.0  # too unequal in size
    both = np.sort(np.concatenate([x, y]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([overlap(x, y) >= SIMILARITY for x, y in zip(a, b)])


def classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class``, the least node that can be reached over ``links`` (``a``, ``b``), stored.

    Every node points to the least node around it, and pointers are followed
    to their ends. Each tree then shrinks to its end, and only links between
    different ends go into the next round, so a large class is soon done.
    """
    found = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("class"))
        ends = materialize(least.select("node", F.least("node", "class").alias("class")), "classes")
        moved = True
        while moved:
            step = materialize(ends.join(_above(ends), "class").select(
                "node", F.col("above").alias("class"), (F.col("above") != F.col("class")).alias("moved")), "classes")
            moved = not step.where("moved").isEmpty()
            ends = step.select("node", "class")
        if found is None:
            found = ends
        else:
            found = materialize(found.join(_above(ends), "class", "left").select(
                "node", F.coalesce("above", "class").alias("class")), "classes")
        of_a, of_b = (ends.select(F.col("node").alias(x), F.col("class").alias(f"end_{x}")) for x in "ab")
        left = links.join(of_a, "a").join(of_b, "b").where("end_a != end_b")
        links = materialize(left.select(F.col("end_a").alias("a"), F.col("end_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return found


def _above(ends: DataFrame) -> DataFrame:
    return ends.select(F.col("node").alias("class"), F.col("class").alias("above"))


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for own in batch.column("elements"):
            np.add.at(counts, np.frombuffer(own.as_py(), np.uint32) % COUNTERS, 1)
    at = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(at), pa.array(counts[at])], ["at", "n"])


def rare_elements(elements: bytes, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest elements of a text and their places in its order from rare to common.

    Of two similar texts, each has their first common element among these.
    Elements that no other text has are left out, but keep their places.
    """
    own = np.frombuffer(elements, np.uint32)
    n = counts[own % COUNTERS]
    first = np.lexsort((own, n))[:int(len(own) * (1 - SIMILARITY) + 1e-6) + 1]
    place = np.flatnonzero(n[first] > 1)
    return own[first[place]], place


def possible_links(texts: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of ``texts`` (``node``, ``class``, ``elements``) of different classes that may be similar.

    Elements are put in one order for all texts, from rare to common. What two
    texts share cannot begin before their first common element, so its places
    and the sizes bound their similarity. No pair that reaches the limit is left out.
    """
    totals = texts.select("elements").mapInArrow(_count_elements, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n"))
    # At most one row per counter.
    common = totals.where("n > 1").toArrow()
    counts = np.ones(COUNTERS, np.int32)
    counts[common["at"].to_numpy()] = np.minimum(common["n"].to_numpy(), np.iinfo(np.int32).max)
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rare_elements(own.as_py(), shared.value) for own in batch.column("elements")]
            if not found:
                continue
            row = pa.array(np.repeat(np.arange(len(found)), [len(place) for _, place in found]))
            sizes = pa.compute.binary_length(batch.column("elements")).cast(pa.int64())
            yield pa.record_batch([
                pa.array(np.concatenate([element for element, _ in found]).astype(np.int64)),
                pa.array(np.concatenate([place for _, place in found]).astype(np.int64)),
                pa.compute.divide(sizes, 4).take(row), batch.column("node").take(row), batch.column("class").take(row),
            ], ["element", "place", "size", "node", "class"])

    rare = materialize(texts.select("node", "class", "elements").mapInArrow(
        rarest, "element bigint, place bigint, size bigint, node binary, class binary"), "rare")
    left = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    may = (F.col("size") <= F.col("size_b")) & (left >= SHARED * (F.col("size") + F.col("size_b")) - 1e-6)
    return meetings(rare).where((F.col("class") != F.col("class_b")) & may).select(
        F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def meetings(rare: DataFrame) -> DataFrame:
    """Rows of ``rare`` (``element``, ``place``, ``size``, ``node``, ``class``) paired with those of larger texts that have the same element.

    Each element has a main class, with most of its texts. Two texts of
    different classes are not both of the main one, so those of the main class
    only meet the others. However large a class of copies is, its texts don't meet each other.
    """
    per_class = rare.groupBy("element", "class").agg(F.count("*").alias("texts"))
    mains = per_class.groupBy("element").agg(F.max_by("class", F.struct("texts", "class")).alias("main"), F.count("*").alias("classes"))
    known = rare.join(mains.where("classes > 1").drop("classes"), "element").withColumn("is_main", F.col("class") == F.col("main"))
    known = materialize(known.drop("main"), "rare")
    larger = known.select("element", *[F.col(c).alias(f"{c}_b") for c in ("place", "size", "node", "class", "is_main")])
    # The smaller text of a pair has the common element even earlier.
    smaller = known.where(F.col("size") - F.col("place") >= 2 * SHARED * F.col("size") - 1e-6)
    return smaller.where("not is_main").join(larger, "element").unionByName(
        smaller.where("is_main").join(larger.where("not is_main_b"), "element"))


def _similar_pairs(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose ``elements`` are similar, stored."""
    compared = pairs.join(elements.select(F.col("node").alias("a"), F.col("elements").alias("of_a")), "a").join(
        elements.select(F.col("node").alias("b"), F.col("elements").alias("of_b")), "b")
    return materialize(compared.where(_similar("of_a", "of_b")).select("a", "b"), "links")


def similar_texts(prints: DataFrame) -> DataFrame | None:
    """``node`` and ``class`` of every text that is similar to another text; None if none is.

    In each band, a few texts are centres and all others are compared with
    them, so comparisons stay in proportion to the texts however large a group
    of copies is. Centres are texts that meet many others in all their bands,
    as an original does whose copies differ from each other. Chance varies
    their order, but alike in all bands of a text, so the bands of one group
    agree on few centres and seldom repeat a comparison. Then all pairs of
    different classes that may be similar are compared, so no link depends on
    the choice of centres.
    """
    bands = prints.where("content is not null").select(F.col("content").alias("node"), F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("texts")
    ).where("first != last").select("band", "texts")
    met = F.sum("texts").over(Window.partitionBy("node")).alias("met")
    shared = materialize(bands.join(crowded, "band").distinct().select("node", "band", met), "bands")
    texts = shared.select("node").distinct()
    # One document stands for all with the same runs.
    chosen = prints.select(F.col("content").alias("node"), "doc_id").join(texts, "node").groupBy("node").agg(
        F.min("doc_id").alias("sample"))
    elements = prints.select("doc_id", "content", "elements").join(
        chosen, (F.col("content") == F.col("node")) & F.col("doc_id").eqNullSafe(F.col("sample"))
    ).select("node", "elements")
    elements = materialize(elements, "elements").dropDuplicates(["node"])

    draws = []
    for n in range(CENTRES):
        luck = F.xxhash64("node", F.lit(n))
        rank = F.col("met") * (1 + F.pmod(luck, F.lit(1000)) / 1000 * (CHANCE if n else 0))
        draws.append(F.min(F.struct(-rank, luck, "node")))
    centres = shared.groupBy("band").agg(F.array_distinct(F.transform(F.array(*draws), lambda x: x["node"])).alias("centres"))
    pairs = shared.join(centres.select("band", F.explode("centres").alias("b")), "band").where(F.col("node") != F.col("b")).select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = _similar_pairs(pairs, elements)
    found = None if links.isEmpty() else classes(links)

    member = shared.withColumn("class", F.col("node"))
    if found is not None:
        member = shared.join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))
    mixed = member.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("greatest")).where(
        "least != greatest").select("band")
    apart = materialize(member.join(mixed, "band").select("node", "class").distinct().join(elements, "node"), "apart")
    new = _similar_pairs(possible_links(apart), apart)
    return found if new.isEmpty() else classes(links.unionByName(new))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Classes of similar documents among ``docs`` (``doc_id``, ``text``).

    Two texts are linked if the multisets of their five-word runs have a
    weighted Jaccard similarity of 0.8 or more; documents that links connect
    form a class. Signatures find pairs that may be linked, and the multisets
    themselves decide.

    Returns ``doc_id``, ``class_id`` (the least id of the class) and ``class_size``
    in rows. A text of fewer than five words is one run. Documents without
    words, nulls among them, are like no other: each id is its own class.
    """
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    prints = materialize(
        rows.mapInArrow(_prints, f"doc_id {doc_id}, content binary, bands array<bigint>, elements binary"), "prints"
    )
    found = similar_texts(prints)
    known = prints.select("doc_id", F.col("content").alias("node"))
    if found is not None:
        known = known.join(found, "node", "left").withColumn("node", F.coalesce("class", "node"))
    own = F.when(F.col("node").isNull(), F.col("doc_id"))
    known = known.select("doc_id", "node", own.alias("alone"))
    groups = known.groupBy(F.col("node").alias("of_node"), F.col("alone").alias("of_alone")).agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    same = F.col("node").eqNullSafe(F.col("of_node")) & F.col("alone").eqNullSafe(F.col("of_alone"))
    return known.join(groups, same).select("doc_id", "class_id", "class_size")
