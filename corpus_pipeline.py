"""From raw documents to the shards of a training corpus, in five stages.

Each stage is a function of a Spark session, the documents that the stage
before it kept, and the folder of input tables. All but the last return
documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import contamination, language, mixing, near_dups, sharding
from emporium.llm.jobs import SHARDS, SOURCE_REPEATS, SOURCE_WEIGHTS, documents
from emporium.sources.tables import read_table
from emporium.workspace import materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents to which the labelled ones can give a language.

    Null texts and those without a letter go. If no document is labelled, no
    language is known and nothing stays.
    """
    model = language.learn_languages(docs)
    kept = language.has_letter(F.col("text"))
    predicted = language.predict_languages(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return predicted.where(kept & (F.col("lang_pred") != language.UNKNOWN)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar documents, the one with the least id.

    Rows that share that id are one document and all stay, as do documents
    without an id and documents without words.
    """
    classes = near_dups.near_duplicates(docs)
    others = classes.where(F.col("doc_id") != F.col("class_id")).select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``; a null text holds none."""
    leaks = contamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return contamination.without_leaks(docs, leaks)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated, cut or left out so that each source has its share of the words.

    A null source is one of its own. Documents without words are left out, and
    rows that share an id are taken alike.
    """
    return mixing.take_mix(docs, mixing.mix_sources(docs, SOURCE_WEIGHTS, SOURCE_REPEATS))


def shard_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every row of the corpus; null texts count as empty ones."""
    return sharding.shard_by_bytes(docs, SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one keeps."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
