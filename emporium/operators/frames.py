"""Small helpers for combining DataFrames."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames with the same columns (matched by name)."""
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame], label: str = "table") -> DataFrame:
    """One row per named table: its name under ``label`` and its ``row_count``."""
    return union_all([
        frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, frame in tables.items()
    ])
