"""Reading the input tables and writing result tables.

Input tables are Parquet, one ``<name>.parquet`` per table under a data
folder. Reads always go through ``spark.read.parquet`` so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emporium.schemas import BRONZE_SCHEMA, RETAIL_LINE_SCHEMA
from emporium.sources.retail_csv import import_retail_lines


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table already arrives in many splits and is returned unchanged;
    a table stored as a few unsplittable row groups is round-robined over
    all cores so that per-row work (JSON parsing) runs in parallel.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    return df if partitions >= cores else df.repartition(cores)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed message table, with its declared Bronze columns."""
    return spread(read_table(spark, data_dir, "event_messages").select(*BRONZE_SCHEMA.fieldNames()))


def read_retail_lines(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType = RETAIL_LINE_SCHEMA
) -> DataFrame:
    """Read retail invoice lines with a declared schema.

    ``fmt`` is ``parquet`` or ``csv`` (as :mod:`emporium.sources.retail_csv`
    writes it). The schema is never inferred: Parquet columns are cast to it,
    CSV is read with it.
    """
    if fmt == "csv":
        return import_retail_lines(spark, path, schema)
    df = spark.read.format(fmt).load(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_lines(spark, table_path(data_dir, "retail_lines"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Write ``df`` as a table at ``path`` (Parquet unless ``fmt`` says otherwise)."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_layer(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an accumulated layer (Silver, Gold, a feature table) as a batch table.

    A missing table is an error rather than an empty frame.
    """
    return spark.read.format(fmt).load(path)
