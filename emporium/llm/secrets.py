"""Finding secrets in text: fixed formats, and runs that look random."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Formats of secrets, in the order in which equal starts are listed.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "entropy")

# Strings that could be keys: long runs of the letters of common encodings.
WINDOW = 20
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Bits per character that a window must reach, by the narrowest class that holds the string.
CLASSES = (
    (re.compile(r"[0-9]+"), None),  # card, phone and order numbers are no keys
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.7),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)
# The same for strings that change between small letters, capitals and digits as often
# as random ones; words and paths with a number don't.
SCRAMBLED = (
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.3),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.6),
)
KIND_CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")
# Part of the neighbours that differ in kind: in strings of one case, and of both.
CHANGES = (0.2, 0.42)
# Words joined by signs, each with a digit at its end at most.
WORDS = re.compile(r"[A-Za-z]+|(?:[A-Za-z]*[0-9]?[+/_=-])+[A-Za-z]*[0-9]?")
# Random-looking strings that are no secrets: UUIDs, the alphabet and digits
# in order, and examples from manuals.
ALLOWED = re.compile(
    r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}|.*(?:EXAMPLE|example)"
    r"|.*(?:abcdefghij|ABCDEFGHIJ|0123456789abcdef).*",
)
_PART = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def least_entropy(text: str) -> float | None:
    """Bits per character from which a window of ``text`` looks random; None if nothing in it can be a key."""
    least = next(bits for chars, bits in CLASSES if chars.fullmatch(text))
    if least is None or ALLOWED.fullmatch(text):
        return None
    changes = len(KIND_CHANGE.findall(text)) / (len(text) - 1)
    for (chars, bits), often in zip(SCRAMBLED, CHANGES):
        if changes >= often and chars.fullmatch(text):
            return min(least, bits)
    return None if WORDS.fullmatch(text) else least


def random_runs(text: str, least: float, window: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Spans of ``text`` whose windows have an entropy of ``least`` bits per character.

    Moving the window by one changes two counts, so its entropy costs the
    same at any width. Overlapping windows become one span.
    """
    counts: dict[str, int] = {}
    total = 0.0  # sum of count * log2(count)
    start = end = None
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += _PART[n + 1] - _PART[n]
        if i >= window - 1:
            if math.log2(window) - total / window >= least - 1e-9:
                if end is not None and i - window + 1 > end:
                    yield start, end
                    start = None
                start, end = (i - window + 1 if start is None else start), i + 1
            old = text[i - window + 1]
            n = counts[old]
            counts[old] = n - 1
            total += _PART[n - 1] - _PART[n]
    if end is not None:
        yield start, end


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind number, end, kind)`` of every secret in ``text``, sorted."""
    low = text.lower()
    found = []
    if any(word in low for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(found)
    for m in CANDIDATE.finditer(text):
        least = least_entropy(m[0])
        if least is None:
            continue
        for start, end in random_runs(m[0], least):
            start, end = start + m.start(), end + m.start()
            if not any(s < end and start < e for s, _, e in known):
                found.append((start, 3, end))
    return [(s, k, e, KINDS[k]) for s, k, e in sorted(found)]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Every secret in ``docs`` (``doc_id``, ``text``), one row per document.

    Looked for are passwords and tokens given by name, cloud access keys, long
    hexadecimal strings, and strings in which a sliding window has the entropy
    of random characters of its class. Known harmless strings are left out,
    as are random runs that touch a secret found by its format.

    Returns ``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``
    (in characters, end exclusive), sorted by start and kind. A null or empty
    text has none. Repeated rows are scanned one by one.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": k, "start": s, "end": e} for s, _, e, k in find_secrets(text.as_py() or "")]
                for text in batch.column("text")
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = docs.select("doc_id", "text")
    doc_id = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {doc_id}, secrets array<struct<kind:string,start:bigint,end:bigint>>")
