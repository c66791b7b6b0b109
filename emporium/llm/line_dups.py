"""Removing passages that an earlier document has, by lines and sentences."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.workspace import materialize

# Sentences or lines that are compared together.
WINDOW = 3
# A repeated passage goes if it has so many words or fills three lines; short common sentences stay.
LEAST_WORDS = 20
# A window is frequent if more than one in so many places holds it, so there are fewer frequent windows than this.
FREQUENT_SHARE = 1_000
# The columns that hold the two halves of a window's digest.
DIGEST = ["high", "low"]
BREAK = re.compile(r"""\n|[.!?]["')\]]*[ \t]+|[。！？]+""")


def split_sentences(text: str) -> list[tuple[int, str]]:
    """``text`` cut after sentences and lines: the number of the line, and the piece without its line break."""
    pieces, line, begin = [], 0, 0
    for found in BREAK.finditer(text):
        end = found.end()
        if found[0] == "\n":
            pieces.append((line, text[begin:end - 1]))
            line += 1
        else:
            pieces.append((line, text[begin:end]))
        begin = end
    return [*pieces, (line, text[begin:])]


def windows(text: str) -> list[bytes]:
    """A 128-bit digest of every run of three sentences; a shorter text is one run if it has words enough.

    Blank pieces are passed over, so that they neither make a passage nor break one.
    """
    stripped = [piece.strip(" ") for _, piece in split_sentences(text)]
    filled = [piece for piece in stripped if piece]
    if len(filled) < WINDOW and sum(len(piece.split()) for piece in filled) < LEAST_WORDS:
        return []
    return [
        hashlib.md5("\n".join(filled[i:i + WINDOW]).encode(), usedforsecurity=False).digest()
        for i in range(max(1, len(filled) - WINDOW + 1))
    ]


def cut_passages(text: str, repeats: list[tuple[int, int | None]]) -> tuple[str, list[int]]:
    """``text`` without its repeated passages, and the numbers of the lines of which nothing is left.

    ``repeats`` lists the windows that stand in an earlier place, and that
    place if it is in the same text.
    """
    pieces = split_sentences(text)
    filled = [i for i, (_, piece) in enumerate(pieces) if piece.strip(" ")]
    repeated, gone = set(), set()
    for place, first in repeats:
        window = range(place, min(place + WINDOW, len(filled)))
        repeated.update(window)
        gone.update(i for i in window if first is None or not first <= i < first + WINDOW)

    cut: set[int] = set()
    begin = 0
    while begin < len(filled):
        end = begin
        while end in repeated:
            end += 1
        if end > begin:
            words = sum(len(pieces[i][1].split()) for i in filled[begin:end])
            lines = {pieces[i][0] for i in filled[begin:end]}
            lines -= {pieces[filled[i]][0] for i in (begin - 1, end) if 0 <= i < len(filled)}  # in part only
            if words >= LEAST_WORDS or len(lines) >= WINDOW:
                cut.update(filled[i] for i in range(begin, end) if i in gone)
        begin = end + 1

    left: dict[int, str] = {}
    touched, stays = set(), set()
    for i, (line, piece) in enumerate(pieces):
        if i in cut:
            touched.add(line)
        else:
            left[line] = left.get(line, "") + piece
            if piece.strip(" "):
                stays.add(line)
    removed = sorted(touched - stays)
    return "\n".join(rest for line, rest in left.items() if line in stays or line not in touched), removed


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of every text: their places, digests as two numbers, and where the text had the same window first."""
    for batch in batches:
        owners, places, digests, earlier = [], [], [], []
        for row, text in enumerate(batch.column("text")):
            seen: dict[bytes, int] = {}
            for place, digest in enumerate(windows(text.as_py() or "")):
                first = seen.setdefault(digest, place)
                owners.append(row)
                places.append(place)
                digests.append(digest)
                earlier.append(first if first < place else None)
        halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
        yield pa.record_batch([
            batch.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(places, pa.int32()),
            pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(earlier, pa.int32()),
        ], ["doc_id", "place", *DIGEST, "earlier"])


def _with_first(places: DataFrame, first: DataFrame) -> DataFrame:
    """``places`` of repeated windows, each with the first document of its window.

    The places of a frequent window stay in the tasks that read them: its first document
    is sent there. So no task of the shuffle gets more than its share.
    """
    frequent = F.col("places") * FREQUENT_SHARE > places.count()
    sent = first.where(frequent).select(*DIGEST, "first_doc", F.lit(True).alias("frequent"))
    marked = places.join(F.broadcast(sent), DIGEST, "left")
    rare = marked.where("frequent is null").drop("first_doc").join(first.where(~frequent).drop("places"), DIGEST)
    return marked.where("frequent").unionByName(rare)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without passages that stand in an earlier place.

    Texts are cut after lines and sentences, and all overlapping windows of
    three such pieces are hashed. The first place of a window, by id (null
    last) and place, stays. What later places cover is merged, and goes if it has 20
    words or fills three lines. Pieces that also belong to the first place, as
    in a line repeated over and over, stay. A text of one or two pieces is
    compared as a whole.

    Returns for every row ``doc_id``, ``text`` (what is left), ``n_lines`` (before)
    and ``removed``, the sorted numbers of the lines removed whole, from 0. White
    space around pieces doesn't matter. A null text stays null and has no
    lines. Rows that share an id are one document and don't repeat each other.
    """
    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    places = materialize(rows.mapInArrow(_windows, f"doc_id {doc_id}, place int, high bigint, low bigint, earlier int"), "passages")
    first = places.groupBy(*DIGEST).agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("places")).where("places > 1")
    first = materialize(first, "repeated-passages")
    own = F.col("doc_id").eqNullSafe(F.col("first_doc"))
    later = _with_first(places, first).where(~own | F.col("earlier").isNotNull())
    repeats = later.groupBy(F.col("doc_id").alias("of_doc")).agg(
        F.collect_set(F.struct("place", F.when(own, F.col("earlier")).alias("first"))).alias("repeats"))

    @F.arrow_udf("text string, removed array<int>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        found = [
            (text, []) if text is None or not places else cut_passages(text, [(x["place"], x["first"]) for x in places])
            for text, places in zip(texts.to_pylist(), repeats.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            [pa.array([text for text, _ in found], pa.string()), pa.array([lines for _, lines in found], pa.list_(pa.int32()))],
            ["text", "removed"])

    joined = rows.join(repeats, rows["doc_id"].eqNullSafe(repeats["of_doc"]), "left")
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")))
    return joined.select("doc_id", n_lines.alias("n_lines"), cut("text", "repeats").alias("left")).select(
        "doc_id", "left.text", "n_lines", "left.removed")
