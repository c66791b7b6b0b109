"""Language identification by prediction by partial matching."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.text_bytes import text_parts

UNKNOWN = "und"
# Bytes before a byte that may predict it.
ORDER = 3
# Labelled documents per language that the model learns from, about.
SAMPLE_DOCS = 1000
# A-Z count as a-z; all other ASCII characters are one gap between words.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = 32
FOLD[97:123] = np.arange(97, 123)
FOLD[65:91] = np.arange(97, 123)
GAP = 32
# Bits of a byte that no context predicts: all folded bytes alike.
ALL_ALIKE = float(np.log2(len(set(FOLD))))


@dataclass
class Contexts:
    """What the contexts of one length predict, for each language.

    A gram is a context and the byte after it, as one number with that byte
    lowest. Both lists hold what occurs in any language, in ascending order.
    """

    grams: np.ndarray
    bits: np.ndarray  # of the gram's last byte; [language, gram]
    contexts: np.ndarray
    escapes: np.ndarray  # bits to go on to the shorter context; [language, context]


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``values`` stands in the ascending ``known``, and whether it is there."""
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The gram of each byte of ``data`` with the ``ORDER`` bytes before it. A text begins after a gap."""
    folded = FOLD[data].astype(np.uint32)
    starts = offsets[:-1]
    grams = folded.copy()
    for back in range(1, ORDER + 1):
        before = np.full(len(folded), GAP, np.uint32)
        before[back:] = folded[:-back]
        for k in range(back):  # not after the text before it
            at = starts + k
            before[at[at < offsets[1:]]] = GAP
        grams |= before << np.uint32(8 * back)
    return grams


@dataclass
class LanguageModel:
    """Frozen code lengths of bytes after their contexts, the longest contexts first."""

    languages: list[str]
    levels: list[Contexts]

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits that each text of ``column`` takes in each language."""
        out = np.zeros((len(column), len(self.languages)))
        for first, data, offsets in text_parts(column):
            part = out[first:first + len(offsets) - 1]

            def add(rows: np.ndarray, table: np.ndarray, at: np.ndarray) -> None:
                for language, bits in enumerate(table):
                    part[:, language] += np.bincount(rows, weights=bits[at], minlength=len(part))

            grams, rows = _grams(data, offsets), np.repeat(np.arange(len(part)), np.diff(offsets))
            for order, level in zip(range(ORDER, -1, -1), self.levels):
                at, seen = _find(grams, level.grams)
                add(rows[seen], level.bits, at[seen])
                grams, rows = grams[~seen], rows[~seen]
                at, seen = _find(grams >> np.uint32(8), level.contexts)
                add(rows[seen], level.escapes, at[seen])
                grams &= np.uint32((1 << 8 * order) - 1)
            part += ALL_ALIKE * np.bincount(rows, minlength=len(part))[:, None]
        return out


NO_LANGUAGE = LanguageModel([], [])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("lang")
        for lang in labels.unique():
            texts = batch.column("text").filter(pa.compute.equal(labels, lang))
            for _, data, offsets in text_parts(texts):
                grams, counts = np.unique(_grams(data, offsets), return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang.as_py()] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(counts.astype(np.int64))],
                    ["lang", "gram", "n"],
                )


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn byte contexts from ``labelled`` documents (``doc_id``, ``text``, ``lang``).

    A context that has been seen predicts the bytes seen after it, and an
    escape to the context one byte shorter with a weight of one count per
    different byte; the shortest predicts all bytes alike. Counts are frozen,
    so the code length of any byte after any context is a fixed number. Only
    contexts that occur are kept, so all bytes and any number of languages are told apart alike.

    Learns from about ``sample_docs`` documents per language, chosen by a hash
    of their id. Rows without text or language teach nothing, and without
    others the model knows no language. The model grows with
    the different byte sequences in the sample, not with the corpus.
    """
    known = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    # One row per language, of which the model holds far more.
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return NO_LANGUAGE
    share = F.element_at(F.create_map(*[F.lit(x) for lang, docs in sizes for x in (lang, sample_docs / docs)]), F.col("lang"))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20) < share)
    grams = sample.select("text", "lang").mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
    # Bounded by the sample, not by the corpus.
    counted = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    if not counted.num_rows:
        return NO_LANGUAGE

    languages = sorted(counted["lang"].unique().to_pylist())
    language = pa.compute.index_in(counted["lang"], pa.array(languages, pa.string())).to_numpy()
    return LanguageModel(languages, _levels(counted["gram"].to_numpy().astype(np.uint32), language, counted["n"].to_numpy()))


def _levels(grams: np.ndarray, language: np.ndarray, n: np.ndarray) -> list[Contexts]:
    """Code lengths from how often (``n``) each gram of the longest contexts occurs in each language."""
    levels: list[Contexts] = []
    for order in range(ORDER + 1):
        known, of_gram = np.unique(grams & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
        contexts, of_context = np.unique(known >> np.uint32(8), return_inverse=True)
        counts = np.zeros((language.max() + 1, len(known)))
        np.add.at(counts, (language, of_gram), n)
        starts = np.flatnonzero(np.diff(of_context, prepend=-1))
        different = np.add.reduceat((counts > 0).astype(float), starts, axis=1)
        total = np.add.reduceat(counts, starts, axis=1) + different
        shorter = levels[0].bits[:, _find(known & np.uint32((1 << 8 * order) - 1), levels[0].grams)[0]] if levels else ALL_ALIKE
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(total > 0, -np.log2(different / total), 0)
            bits = np.where(counts > 0, -np.log2(counts / total[:, of_context]), escapes[:, of_context] + shorter)
        levels.insert(0, Contexts(known, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return levels


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the language in which the text is shortest, and ``score``, its probability.

    The whole text counts. Where the text is null or has no letter, or the
    model knows no language, the language is ``und`` and the score 0. Columns of ``docs`` with the new names
    are replaced.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).drop("text").schema

    @F.arrow_udf(schema)
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        bits = model.code_lengths(texts)
        best = bits.argmin(axis=1)
        odds = np.exp2(bits.min(axis=1)[:, None] - bits)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages, pa.string()).take(pa.array(best)), pa.array(1 / odds.sum(axis=1))],
            ["lang_pred", "score"],
        )

    guess = docs.withColumn("_guess", predict("text")).withColumn("_letters", has_letter(F.col("text")))
    return guess.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("_guess.lang_pred")).otherwise(F.lit(UNKNOWN)),
        "score": F.when(F.col("_letters"), F.col("_guess.score")).otherwise(F.lit(0.0)),
    }).drop("_guess", "_letters")
