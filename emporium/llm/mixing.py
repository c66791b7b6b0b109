"""Mixing sources to target weights by exact word budgets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.prefix import running_totals

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# A place between a word and the white space after it.
AFTER_WORD = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def source_targets(sizes: DataFrame, weights: list[int], max_repeats: int) -> DataFrame:
    """Share the total size among the sources of ``sizes`` (``source``, ``source_size``).

    Sources in code-point order (null last) weigh ``weights``, repeating. A
    target stops at ``max_repeats`` times the source's size; what it leaves is
    shared among the others by weight. With the sources sorted by the level
    at which they fill up, one pass finds the level that uses everything.
    The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"),
    ).withColumn("most", F.col("source_size") * max_repeats)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    fuller = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    emptier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(emptier), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(fuller))
    fits = F.col("level") * F.col("weight") < F.col("most")
    # The first source that does not fill up sets the level of all that follow it.
    common = F.min_by(F.when(fits, F.col("level")), F.when(fits, F.col("most") / F.col("weight"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(common, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def mix_sources(docs: DataFrame, weights: list[int], max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How many words a mix takes of each of ``docs`` (``doc_id``, ``text``, ``source``).

    Each source's documents are put in a random but repeatable order (a hash
    of the id) and read over and over until the source's budget, its rounded
    target, is spent: whole epochs first, then documents up to the budget.
    The document at the cut gives only its first words, so each source meets
    its budget exactly.

    Returns ``doc_id``, ``size`` in words, ``source``, ``source_size``,
    ``target`` and ``taken``. A null text has no words and gives none; null is
    a source of its own, as is the empty name. Rows that repeat an id count
    separately.
    """
    rows = docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("order"),
    )
    placed = running_totals(rows, ["order", "doc_id", "size"], ["size"], group="source")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats).withColumnRenamed("source", "of_source")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("size_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.join(targets, placed["source"].eqNullSafe(targets["of_source"])).select(
        "doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken")
    )


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its ``words``-th word, white space as it stands."""
    return F.array_join(F.slice(F.split(text, AFTER_WORD), 1, words), "")


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of the mix: ``docs`` repeated and cut as ``plan`` (from ``mix_sources``) says.

    Columns are those of ``docs``; ``n_chars``, if there, follows the text.
    Documents of which nothing is taken are left out.
    """
    chosen = plan.where(F.col("taken") > 0).groupBy(F.col("doc_id").alias("_mix_id")).agg(
        F.max("size").alias("_mix_size"), F.max("taken").alias("_mix_taken")
    )
    whole = F.array_repeat(F.col("_mix_size"), F.floor(F.col("_mix_taken") / F.col("_mix_size")).cast("int"))
    part = F.col("_mix_taken") % F.col("_mix_size")
    parts = F.when(part > 0, F.concat(whole, F.array(part))).otherwise(whole)
    text = F.when(F.col("_mix_words") == F.col("_mix_size"), F.col("text")).otherwise(
        first_words(F.col("text"), F.col("_mix_words").cast("int"))
    )
    rows = docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_mix_id"])).withColumn("_mix_words", F.explode(parts))
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
