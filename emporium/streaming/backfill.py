"""Insert-only backfill of late and replayed records into a stored Silver table.

Streaming Silver drops records that arrive behind its watermark; they stay
in Bronze. A backfill parses such records with the same Silver rules and
merges them in: a row is inserted only when no equal row (all columns,
nulls equal to nulls) is already stored, so running a backfill again, or
over an overlapping set of records, inserts nothing.

Merged rows are kept beside the table, in ``<path>-backfill``, and readers take
both. No file of the table itself changes, so a stream that still writes it,
and whose log lists its files, is not disturbed. Each merge is written under
a hidden name and appears by one rename: readers see all of it or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from emporium.sources import layers
from emporium.streaming import compaction
from emporium.workspace import materialize


def merge_path(path: str, name: str) -> str:
    """Where the merge ``name`` into the table at ``path`` is kept; hidden from readers if the name begins with ``_``."""
    return f"{path.rstrip('/')}-backfill/{name}"


def published_merges(spark: SparkSession, path: str) -> dict[str, str]:
    """The merges that readers of the table at ``path`` take with it: name to folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(merge_path(path, ""))
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [merge.getPath() for merge in store.listStatus(folder)] if store.exists(folder) else []
    return {merge.getName(): str(merge) for merge in found if not merge.getName().startswith("_")}


def create_silver(silver: DataFrame, path: str) -> None:
    """Write an initial Silver table, partitioned by event date. A table with merged rows is not replaced."""
    if published_merges(silver.sparkSession, path):
        raise FileExistsError(f"{path} has merged rows; write the new table to another path")
    layers.write_silver(silver, path)


def read_silver_table(spark: SparkSession, path: str) -> DataFrame:
    """Silver with all rows merged into it so far, from compacted files where there are some."""
    layers.read_silver(spark, path)  # a missing table raises
    return compaction.read_current(spark, path, table_parts(spark, path))


def table_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the table's rows as they were written: its own, and one per merge."""
    return [path, *published_merges(spark, path).values()]


def compact_silver(spark: SparkSession, path: str, rows_per_file: int = compaction.ROWS_PER_FILE) -> DataFrame:
    """Merge the table's files, streamed and merged alike, into few per event date; see :mod:`emporium.streaming.compaction`."""
    return compaction.compact(spark, path, table_parts(spark, path), rows_per_file)


def new_rows(candidates: DataFrame, existing: DataFrame, keys: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Candidate rows with no equal stored row (null-safe on every key column).

    Only the stored ``event_date`` partitions that candidates fall in are
    compared: their dates (at most one per calendar day) become a partition
    filter, so a backfill of a few late days does not read all of Silver.
    """
    dates = [row[0] for row in candidates.select("event_date").distinct().collect()]
    relevant = existing.where(F.col("event_date").isin(dates))
    condition = [candidates[c].eqNullSafe(relevant[c]) for c in keys]
    return candidates.join(relevant, condition, "left_anti")


def merge_into_silver(spark: SparkSession, candidates: DataFrame, path: str) -> int:
    """Insert the candidate rows that Silver lacks; return how many were inserted.

    Merges into one table run one at a time.
    """
    staged = materialize(candidates.select(*SILVER_COLUMNS).dropDuplicates(), "backfill-candidates")
    name = uuid.uuid4().hex
    hidden = merge_path(path, f"_{name}")
    # Stored first, as the write reads its rows twice, to find their ranges and to fill them.
    missing = materialize(new_rows(staged, read_silver_table(spark, path)), "backfill-rows")
    layers.write_silver(missing, hidden)
    count = spark.read.schema(SILVER_SCHEMA).parquet(hidden).count()
    if count:
        publish(spark, hidden, merge_path(path, name))
    return count


def publish(spark: SparkSession, hidden: str, shown: str) -> None:
    """Make a written merge visible to readers."""
    make = spark._jvm.org.apache.hadoop.fs.Path
    source = make(hidden)
    if not source.getFileSystem(spark._jsc.hadoopConfiguration()).rename(source, make(shown)):
        raise OSError(f"cannot publish {hidden}")
