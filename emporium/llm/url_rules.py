"""Blocking and allowing web addresses by host and path rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of the digest that the join uses; the whole digest confirms.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII letters in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.coalesce(found, F.lit("")), upper, lower)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``) by ``rules`` (``host``, ``path``, ``verdict``).

    A rule fits its host and all subdomains, for paths that start with its
    path. Each address is expanded into the host suffixes and path prefixes
    that some rule could name, which are joined with the rules on a short
    digest prefix and confirmed by the whole digest. The longest fitting rule
    wins; of equally long ones, ``block`` wins over ``allow``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path, or null) and
    ``verdict``, the rule's or else ``default``. An address that is null or
    has no ``://`` has an empty host and path, which no rule fits. Rules with a
    null are ignored; repeated rows are judged alike.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).where("host != ''")
    # Shapes that rules have: labels in the host and length of the path. Far
    # fewer than rules, as both are bounded by what an address can hold.
    labels = F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
    shapes = [[*shape] for shape in rules.select(labels, F.length("path")).distinct().collect()]

    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # One expression for all shapes, so its size does not depend on the rules.
    fitting = F.filter(F.lit(shapes).cast("array<array<int>>"), lambda s: (s[0] <= labels) & (s[1] <= F.length("path")))
    named = F.transform(fitting, lambda s: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s[0]), F.lit("\n"), F.substring("path", F.lit(1), s[1])))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    listed = rules.select(
        digest(F.concat("host", F.lit("\n"), "path")).alias("rule_digest"),
        F.concat("host", "path").alias("rule"), "verdict",
    ).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # Only addresses with a hit reach the shuffle, one row per address and task.
    expanded = seen.where("host != ''").select("host", "path", F.explode(named).alias("e")).withColumn(
        "digest", digest(F.col("e"))).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = (
        expanded.join(listed, "prefix").where(F.col("digest") == F.col("rule_digest"))
        .groupBy(F.col("host").alias("for_host"), F.col("path").alias("for_path")).agg(F.max(rank).alias("best"))
    )
    same = (F.col("host") == F.col("for_host")) & (F.col("path") == F.col("for_path"))
    return seen.join(best, same, "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
