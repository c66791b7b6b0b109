"""Finding benchmark items in documents, with a few edits allowed."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 16
# Characters of benchmark text searched in one pass over the documents.
BLOCK_CHARS = 2_000_000


def plain(text: str | None) -> str:
    """Lower case, with single blanks: what an item and its copy have in common."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` cut into ``edits + 1`` pieces, with their places. A copy with that many edits holds one unchanged."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def masks(item: str) -> dict[str, int]:
    """For each character, the places at which ``item`` has it, as bits."""
    found: dict[str, int] = {}
    for i, char in enumerate(item):
        found[char] = found.get(char, 0) | 1 << i
    return found


def least_distance(places: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Fewest edits between an item and any part of ``text``, and where that part ends.

    Myers' algorithm: one column of the edit table is kept as two bit vectors
    of rises and falls, and each character of the text updates all of it.
    """
    full, last = (1 << length) - 1, 1 << (length - 1)
    rises, falls, score = full, 0, length
    best = (length, 0)
    for end, char in enumerate(text, 1):
        match = places.get(char, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up = falls | (full & ~(diagonal | rises))
        down = rises & diagonal
        if up & last:
            score += 1
        elif down & last:
            score -= 1
        up, down = up << 1, down << 1
        rises = full & (down | ~(diagonal | up))
        falls = up & diagonal
        if score < best[0]:
            best = (score, end)
    return best


class ItemFinder:
    """Finds a fixed set of benchmark items in texts."""

    def __init__(self, items: list[tuple[int, str]], chars_per_edit: int):
        self.items = [(key, text, len(text) // chars_per_edit, masks(text)) for key, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, edits, _) in enumerate(self.items):
            for at, piece in pieces(text, edits):
                places.setdefault(piece, []).append((n, at))
        self.pieces = ahocorasick.Automaton()
        for piece, where in places.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items that ``text`` holds, with the fewest edits seen for each."""
        found: dict[int, int] = {}
        tried: dict[int, int] = {}  # item number: how far the text was searched for it
        for last, (size, where) in self.pieces.iter(text):
            for n, at in where:
                key, item, edits, places = self.items[n]
                start = last + 1 - size - at  # where the item would begin
                if found.get(key) == 0 or tried.get(n) == start:
                    continue
                tried[n] = start
                if text.startswith(item, max(start, 0)):
                    found[key] = 0
                    continue
                around = text[max(0, start - edits): start + len(item) + edits]
                distance, _ = least_distance(places, len(item), around)
                if distance <= min(edits, found.get(key, edits)):
                    found[key] = distance
        return found


def benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items (``item_id``, ``text``) in blocks of about ``block_chars`` characters, so that any benchmark fits."""
    items = benchmark.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        rows = [(row.item_id, plain(row.text)) for row in part.toLocalIterator()]
        yield [(key, text) for key, text in rows if text]


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, chars_per_edit: int = CHARS_PER_EDIT, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Documents that hold a benchmark item, as rows ``doc_id``, ``item_id``, ``edits``.

    An item counts as leaked where some part of the text is as close as one
    edit (a character added, removed or changed) per ``chars_per_edit``
    characters, letter case and white space aside. Cut into one piece more
    than the edits allowed, some piece must stand unchanged; an automaton
    finds those, and the bit-parallel edit distance settles each.

    The benchmark is a query set: it is searched in blocks of bounded size,
    each in one pass over the documents without a shuffle. Null and blank
    texts hold nothing and are held by nothing. A document that is there twice
    is reported twice, an item that is there twice under each of its ids.
    """
    rows = docs.select("doc_id", "text").where("text is not null")
    types = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id bigint, edits int"

    def search(items: list[tuple[int, str]]):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(items, chars_per_edit)
            for batch in batches:
                at, ids, edits = [], [], []
                for i, text in enumerate(batch.column("text") if items else []):
                    for key, distance in finder.find(plain(text.as_py())).items():
                        at.append(i), ids.append(key), edits.append(distance)
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(ids, pa.int64()),
                     pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )
        return scan

    found = None
    for items in benchmark_blocks(benchmark, block_chars):
        part = rows.mapInArrow(search(items), types)
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """``docs`` less the documents that ``leaks`` (from ``find_leaks``) names."""
    leaked = leaks.select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked"]), "left_anti")
