"""Spelling variants: frequent words that differ by one letter from a much more frequent one."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.workspace import materialize

LETTERS = r"[A-Za-zÀ-ÿ]"
# Words of one tile; a larger group is compared tile by tile.
TILE = 256
# Code points compared at once.
PART = 1 << 22


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n``, how often it occurs in ``docs``: runs of letters, A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))).alias("run"))
    # Case is dropped after the first count, when each run is left only once.
    counts = runs.groupBy("run").agg(F.count("*").alias("n"))
    return counts.groupBy(F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(
        F.sum("n").alias("n")).where(F.col("n") >= least_count)


def tiles(words: DataFrame) -> DataFrame:
    """``words`` (``word``, ``n``) in tiles that hold every pair a single edit apart.

    If the longer of two such words has ``longest`` letters, they share its
    first half or the rest of it. Words that share one are a group. A group is
    dealt by hash into blocks, and each pair of blocks is a tile. Returns
    ``longest``, whether the ``suffix`` is shared, and the two blocks as
    lists, ``left`` and ``right``; ``right`` is null where a block meets itself.
    """
    longest, half = F.col("longest"), F.ceil(F.col("longest") / 2).cast("int")
    shared = F.when(F.col("suffix"), F.expr("right(word, longest - ceil(longest / 2))")).otherwise(F.substring("word", F.lit(1), half))
    keyed = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")).select(
        "word", "n", "longest", F.explode(F.array(F.lit(False), F.lit(True))).alias("suffix")
    ).withColumn("group", F.xxhash64(longest, "suffix", shared))
    keyed = materialize(keyed, "words")
    groups = keyed.groupBy("group").agg(F.count("*").alias("words")).where("words > 1").select(
        "group", F.ceil(F.col("words") / TILE).cast("int").alias("blocks"))
    placed = keyed.join(groups, "group").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = placed.withColumn("other", other).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    entry = F.struct("word", "n")
    return met.groupBy("group", "longest", "suffix", "low", "high").agg(
        F.collect_list(F.when(F.col("block") == F.col("low"), entry)).alias("left"),
        F.collect_list(F.when(F.col("block") != F.col("low"), entry)).alias("right"),
    ).select("longest", "suffix", "left", F.when(F.col("low") != F.col("high"), F.col("right")).alias("right"))


def single_edits(words: list[str], i: np.ndarray, j: np.ndarray, longest: int, suffix: bool) -> np.ndarray:
    """Which pairs ``words[i]``, ``words[j]`` of different words are a single edit apart.

    The words have ``longest`` letters or one less. Common prefix and common
    suffix then reach ``longest`` - 1 together. Pairs with one of ``longest``
    letters count once: with ``suffix``, only if they don't share the first half too.
    """
    width = f"<U{longest}"
    forth = np.array(words, width).view(np.uint32).reshape(-1, longest)
    back = np.array([word[::-1] for word in words], width).view(np.uint32).reshape(-1, longest)
    full = np.array([len(word) == longest for word in words])
    found = []
    step = max(1, PART // longest)
    for k in range(0, len(i), step):
        a, b = i[k:k + step], j[k:k + step]
        prefix = (forth[a] != forth[b]).argmax(1)
        near = prefix + (back[a] != back[b]).argmax(1) >= longest - 1
        found.append(near & (full[a] | full[b]) & ((prefix < (longest + 1) // 2) == suffix))
    return np.concatenate(found) if found else np.zeros(0, bool)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_kind: dict[tuple[int, bool], tuple[list, list, list]] = {}
        for tile in batch.to_pylist():
            entries, i, j = by_kind.setdefault((tile["longest"], tile["suffix"]), ([], [], []))
            first, a, b = len(entries), len(tile["left"]), len(tile["right"] or ())
            entries += tile["left"] + (tile["right"] or [])
            if tile["right"] is None:
                x, y = np.triu_indices(a, 1)
            else:
                x, y = np.repeat(np.arange(a), b), np.tile(np.arange(a, a + b), a)
            i.append(x + first)
            j.append(y + first)
        for (longest, suffix), (entries, i, j) in by_kind.items():
            i, j = np.concatenate(i), np.concatenate(j)
            near = single_edits([entry["word"] for entry in entries], i, j, longest, suffix)
            pairs = [(entries[x], entries[y]) for x, y in zip(i[near].tolist(), j[near].tolist())]
            pairs += [(b, a) for a, b in pairs]
            yield pa.record_batch([
                pa.array([a["word"] for a, _ in pairs], pa.string()), pa.array([b["word"] for _, b in pairs], pa.string()),
                pa.array([b["n"] for _, b in pairs], pa.int64()),
            ], ["word", "near", "near_n"])


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``forms`` (``word``, ``form``) from it ends.

    Each round doubles the way followed. Counts grow along it by a factor, so it is short.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = found.select(F.col("word").alias("at"), F.col("root").alias("next"))
        step = materialize(found.join(onward, F.col("root") == F.col("at"), "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        found = step.select("word", "root")
        if step.where("moved").isEmpty():
            return found


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The frequent words of ``docs`` (``text``) and the forms that rarer ones are variants of.

    Words are runs of letters (A-Z in lower case) with ``least_length`` letters
    and ``least_count`` occurrences in all documents. Two are near if one
    inserted, deleted or replaced letter makes one of the other. The ``form`` of a word is its most
    frequent near word (of equally frequent ones the first in code-point order), if that occurs ``ratio`` times as often or more.

    Returns ``word``, ``form``, ``root`` (the last of the forms that lead on from
    the word, or the word itself), ``n``, ``n_near`` (near words) and ``form_n``.
    Null texts have no words; without frequent words there are no rows.
    """
    words = materialize(word_counts(docs, least_length, least_count), "words")
    pairs = tiles(words).mapInArrow(_compare, "word string, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.below") >= ratio * F.col("n")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.below")).alias("form_n"),
    ), "words")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
