"""Stored layers: Silver, the feature table and the exported comparison.

Silver is stored partitioned by ``event_date`` so that date filters prune
whole folders. The feature table is replaced on every save. The model
comparison is exported as CSV with a header and read back with its
declared schema, never an inferred one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from emporium.schemas import COMPARISON_SCHEMA, FEATURE_TABLE_SCHEMA, SILVER_SCHEMA


class MissingTableError(FileNotFoundError):
    """A stored layer that a job needs has not been written."""


def write_silver(silver: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write Silver partitioned by ``event_date``, rows in event-time order.

    Rows are range-partitioned by (event_date, event_ts) first, so each
    task writes a contiguous stretch of time: a date gets one file per task
    that covers it (a large day is still split over several tasks), and
    every file's min/max statistics on ``event_ts`` are tight for later
    time filters.
    """
    partitions = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = silver.repartitionByRange(partitions, "event_date", "event_ts").sortWithinPartitions("event_ts")
    ordered.write.mode(mode).partitionBy("event_date").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Accumulated Silver as a batch table; a missing table raises."""
    try:
        df = spark.read.schema(SILVER_SCHEMA).parquet(path)
        df.schema  # resolves the path now, so a missing table fails here
        return df.select(*SILVER_SCHEMA.fieldNames())
    except AnalysisException as err:
        raise MissingTableError(f"Silver table not found at {path}") from err


def save_features(table: DataFrame, path: str) -> None:
    """Write the feature table, replacing any earlier one."""
    table.write.mode("overwrite").parquet(path)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Load the feature table; its absence is an error, never an empty table."""
    try:
        return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path).select(*FEATURE_TABLE_SCHEMA.fieldNames())
    except AnalysisException as err:
        raise MissingTableError(f"feature table not found at {path}") from err


def export_results(results: DataFrame, path: str) -> None:
    """Write the comparison as CSV with a header row and no index column."""
    results.write.mode("overwrite").option("header", True).csv(path)


def load_results(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported comparison with its declared schema."""
    try:
        return spark.read.schema(COMPARISON_SCHEMA).option("header", True).csv(path)
    except AnalysisException as err:
        raise MissingTableError(f"results file not found at {path}") from err


def read_evolved(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Read tables written before and after columns were added, as one table.

    Parquet schemas are merged; a column missing from older files reads as
    null there.
    """
    return spark.read.format(fmt).option("mergeSchema", True).load(paths)
