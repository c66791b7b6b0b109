"""The corpus operators applied to a folder of input tables.

Each job takes a Spark session and the folder that holds ``documents``,
``pages`` and ``benchmark`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    archives, contamination, exact_dups, language, line_dups, mixing, near_dups, secrets, sharding, simhash,
    url_rules,
)
from emporium.sources.tables import read_table

SHARDS = 40
SOURCE_WEIGHTS = [1, 2, 3]
SOURCE_REPEATS = 3
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Of four documents, one is held out from learning languages.
FOLDS, HELD_OUT_FOLD = 4, 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with their slot in the shard."""
    return sharding.shard_by_bytes(documents(spark, data_dir), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of similar documents."""
    return near_dups.near_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix with sources weighing 1, 2 and 3 in turn."""
    return mixing.mix_sources(documents(spark, data_dir), SOURCE_WEIGHTS, SOURCE_REPEATS).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by format, all spans, and a digest of those with a fixed format."""
    found = secrets.scan_secrets(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_span_list(fixed).cast("binary"), 256).alias("base_sha256"), _span_list(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, each with the item and the edits between them."""
    return contamination.find_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dups.exact_duplicates(documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the rules of this module."""
    rows = [F.struct(*[F.lit(x).alias(name) for name, x in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dups.remove_repeated_lines(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    return language.predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after writing all pages to web archives and reading them back."""
    return archives.payload_sizes(archives.archive_pages(read_table(spark, data_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the least id that close fingerprints lead to."""
    return simhash.simhash_components(documents(spark, data_dir))
