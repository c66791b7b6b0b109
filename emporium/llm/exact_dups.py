"""Exact duplicates by composable fingerprints, confirmed by comparing texts."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from emporium.workspace import materialize

# Fingerprints are polynomials in 256 modulo these primes. Sums of up to 2**17
# residues fit a BIGINT.
PRIMES = (2**46 - 21, 2**45 - 55)
# Bytes hashed or compared at once.
PIECE_BYTES = 1 << 16
# Longer texts are fingerprinted by many tasks.
HUGE_BYTES = 1 << 24


def ascii_lower(text: str | None) -> bytes:
    """UTF-8 of ``text`` with A-Z in lower case, which is all that ``bytes.lower`` changes."""
    return (text or "").encode().lower()


def piece_print(piece: bytes, at: int, after: int, prime: int) -> int:
    """What ``piece``, with ``at`` bytes before it and ``after`` behind it, adds to its text's fingerprint.

    A 1 before the first piece sets texts apart that begin with zero bytes.
    """
    return int.from_bytes(piece if at else b"\1" + piece, "big") % prime * pow(256, after, prime) % prime


def fingerprint(text: bytes, prime: int, piece_bytes: int = PIECE_BYTES) -> int:
    """The sum of what the text's pieces add, in any order."""
    size = len(text)
    return sum(
        piece_print(text[at:at + piece_bytes], at, max(0, size - at - piece_bytes), prime)
        for at in range(0, max(size, 1), piece_bytes)
    ) % prime


_PRINT = StructType().add("a", LongType()).add("b", LongType())


@F.pandas_udf(StructType([*_PRINT.fields]).add("sha256", StringType()))
def _whole_prints(texts: pd.Series, huge: pd.Series) -> pd.DataFrame:
    """Fingerprints and SHA-256 of normalised texts; huge ones are fingerprinted by pieces elsewhere."""
    low = [ascii_lower(t) for t in texts]
    rows = [
        (*(None if big else fingerprint(t, p) for p in PRIMES), hashlib.sha256(t).hexdigest())
        for t, big in zip(low, huge)
    ]
    return pd.DataFrame(rows, columns=["a", "b", "sha256"]).astype({"a": "Int64", "b": "Int64"})


@F.pandas_udf(_PRINT)
def _piece_prints(pieces: pd.Series, at: pd.Series, after: pd.Series) -> pd.DataFrame:
    rows = [(bytes(t).lower(), int(i), int(k)) for t, i, k in zip(pieces, at, after)]
    return pd.DataFrame({name: [piece_print(*row, prime) for row in rows] for name, prime in zip("ab", PRIMES)})


@F.pandas_udf(BinaryType())
def _lower(pieces: pd.Series) -> pd.Series:
    return pieces.map(lambda p: bytes(p).lower())


def text_pieces(piece_bytes: int) -> Column:
    """``text`` as an array of ``at`` (first byte) and ``piece``; a text without bytes has one empty piece."""
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(piece_bytes))
    return F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(data, at + 1, F.lit(piece_bytes)).alias("piece")))


def text_prints(docs: DataFrame, huge_bytes: int = HUGE_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, fingerprints ``a`` and ``b`` and ``sha256`` of every row's normalised text, stored.

    The pieces of texts above ``huge_bytes`` are spread over all tasks. Each is
    shifted by the length of what follows it, so their sum, in any order, is
    the text's fingerprint.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = docs.select(
        "doc_id", size.alias("n_bytes"), F.xxhash64("text").alias("text_hash"),
        _whole_prints("text", size > huge_bytes).alias("p"),
    )
    stored = materialize(rows.select("doc_id", "n_bytes", "text_hash", "p.*"), "prints")

    pieces = docs.where(size > huge_bytes).select(
        F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text"), size.alias("total"),
        F.inline(text_pieces(piece_bytes)),
    ).repartition("of_doc", "of_text", "at")
    after = F.greatest(F.col("total") - F.col("at") - piece_bytes, F.lit(0))
    shifted = pieces.select("of_doc", "of_text", "total", "at", _piece_prints("piece", "at", after).alias("p"))
    # A row that is there twice has each piece twice.
    once = shifted.groupBy("of_doc", "of_text", "total", "at").agg(F.max("p").alias("p"))
    summed = once.groupBy("of_doc", "of_text", "total").agg(F.sum("p.a").alias("sum_a"), F.sum("p.b").alias("sum_b"))
    huge = summed.select(
        "of_doc", "of_text",
        *[(F.col(f"sum_{name}") % prime).alias(f"huge_{name}") for name, prime in zip("ab", PRIMES)],
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    columns = ["doc_id", "n_bytes", "a", "b", "sha256"]
    large = stored.where(F.col("n_bytes") > huge_bytes).join(huge, same).withColumns({"a": F.col("huge_a"), "b": F.col("huge_b")})
    return stored.where(F.col("n_bytes") <= huge_bytes).select(*columns).unionByName(large.select(*columns))


def exact_duplicates(docs: DataFrame, huge_bytes: int = HUGE_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by equal text, the case of A-Z aside; the largest id of a group stays.

    Texts with equal length and fingerprint are candidates. They are compared
    piece by piece: the least and the greatest piece at each place must be
    the same, which needs no group in one task. A group that fails is split
    by SHA-256.

    Returns, for every row, ``doc_id``, ``keep_id``, ``group_size`` (rows), ``kept``
    and ``text_sha256``. A null text equals the empty one. Rows that repeat an
    id and its text are one document: they stay or go together.
    """
    prints = text_prints(docs, huge_bytes, piece_bytes)
    key = ["n_bytes", "a", "b"]
    repeated = prints.groupBy(*key).agg(F.count("*").alias("rows")).where("rows > 1").drop("rows")
    candidates = prints.join(repeated, key).select(F.col("doc_id").alias("_candidate"), *[F.col(k).alias(f"_{k}") for k in key]).distinct()
    texts = docs.select("doc_id", "text").join(candidates, docs["doc_id"].eqNullSafe(F.col("_candidate")))
    texts = texts.where(F.coalesce(F.octet_length("text"), F.lit(0)) == F.col("_n_bytes"))
    pieces = texts.select(*[f"_{k}" for k in key], F.inline(text_pieces(piece_bytes)))
    compared = pieces.withColumn("piece", _lower("piece")).groupBy(*[f"_{k}" for k in key], "at").agg(
        F.min("piece").alias("least"), F.max("piece").alias("greatest")
    )
    unequal = compared.where("least != greatest").select(*[F.col(f"_{k}").alias(k) for k in key]).distinct()

    marked = prints.join(unequal.withColumn("split", F.lit(True)), key, "left")
    marked = marked.withColumn("part", F.when(F.col("split"), F.col("sha256")).otherwise(F.lit("")))
    groups = marked.groupBy(*key, "part").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return marked.join(groups, [*key, "part"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
