"""Merging the small files of a stored Silver table into few per event date.

Streams and backfills leave many small files. Compaction writes the rows of a
date anew, in ``<path>-compacted``, with a list of the files they come from.
Readers take the new files and leave out those on the list. Both happen with
one rename per date, so a reader has a date's old files or its new ones. No
older file is changed or removed: a stream that writes the table or reads it
goes on as before, and so does a reader that has just listed its files.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.frames import union_all
from emporium.operators.scans import running_before
from emporium.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from emporium.workspace import path_exists

ROWS_PER_FILE = 1_000_000
# Where a compacted file lies below the folder of its table: its date, and the compaction that wrote it.
_COMPACTED = re.compile(r"event_date=([^/]+)/version=([^/]+)/")
_DATE = re.compile(r"event_date=([^/]+)/")


def _folders(path: str) -> tuple[str, str]:
    """Where compacted rows and the lists of replaced files are kept."""
    return f"{path.rstrip('/')}-compacted", f"{path.rstrip('/')}-compacted-lists"


def _files(spark: SparkSession, folder: str) -> list[str]:
    return [unquote(name) for name in spark.read.schema(SILVER_SCHEMA).parquet(folder).inputFiles()]


def current_files(spark: SparkSession, path: str, parts: list[str]) -> dict[str, list[str]]:
    """The files that hold the table now, by the folder they belong to.

    ``parts`` are the table's own folder and those of its merges. Their file
    names are what Spark lists for any read of the table.
    """
    compacted, lists = _folders(path)
    if not path_exists(spark, compacted):
        return {part: _files(spark, part) for part in parts}
    files = {compacted: _files(spark, compacted)}
    shown = {_COMPACTED.search(name).groups() for name in files[compacted]}
    files |= {part: _files(spark, part) for part in parts}
    listed = spark.read.parquet(lists).select(F.col("event_date").cast("string"), "version", "file")
    replaced = {file for date, version, file in listed.collect() if (date, version) in shown}
    return {part: [name for name in names if name not in replaced] for part, names in files.items()}


def read_current(spark: SparkSession, path: str, parts: list[str]) -> DataFrame:
    """Silver as it is now: compacted dates from their new files, all else from ``parts``."""
    if not path_exists(spark, _folders(path)[0]):
        return union_all([spark.read.schema(SILVER_SCHEMA).parquet(part).select(*SILVER_COLUMNS) for part in parts])
    return _read(spark, current_files(spark, path, parts))


def _read(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    frames = [spark.read.schema(SILVER_SCHEMA).option("basePath", part).parquet(*names).select(*SILVER_COLUMNS)
              for part, names in files.items() if names]
    return union_all(frames) if frames else spark.createDataFrame([], SILVER_SCHEMA)


def compact(spark: SparkSession, path: str, parts: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Give every date as few files as ``rows_per_file`` allows; return rows and files per date.

    Only dates with another number of files are written anew, so a second
    compaction writes nothing. Compactions and merges of one table run one at a time.
    """
    before = current_files(spark, path, parts)
    table = _read(spark, before)
    names = [name for found in before.values() for name in found]
    old = Counter(_DATE.search(name)[1] for name in names)
    # One row per calendar day.
    rows = {str(r["event_date"]): r["count"] for r in table.groupBy("event_date").count().collect()}
    wanted = {date: -(-n // rows_per_file) for date, n in rows.items()}
    stale = [date for date in rows if old[date] != wanted[date]]
    if stale:
        _rewrite(spark, path, table.where(F.col("event_date").isin([F.lit(date).cast("date") for date in stale])),
                 [(date, name) for name in names if (date := _DATE.search(name)[1]) in set(stale)], rows_per_file,
                 [date for date in stale if wanted[date] > 1])
    new = Counter(_DATE.search(name)[1] for found in current_files(spark, path, parts).values() for name in found)
    report = [(date, n, old[date], new[date]) for date, n in sorted(rows.items())]
    return spark.createDataFrame(report, "event_date string, row_count bigint, files_before bigint, files_after bigint").select(
        F.col("event_date").cast("date"), "row_count", "files_before", "files_after")


def _rewrite(spark: SparkSession, path: str, rows: DataFrame, replaced: list[tuple[str, str]], rows_per_file: int,
             split: list[str]) -> None:
    """Write ``rows`` into new files, then show them date by date in place of the ``replaced`` ones.

    Only the dates in ``split`` take several files, so only their rows are put in order and counted.
    """
    compacted, lists = _folders(path)
    version = uuid.uuid4().hex
    hidden = f"{compacted}/_{version}"
    large = F.col("event_date").isin([F.lit(date).cast("date") for date in split])
    dealt = rows.where(~large).withColumn("file", F.lit(0).cast("long"))
    if split:
        placed = running_before(rows.where(large).withColumn("_row", F.lit(1)), ["event_ts"], {"_before": ("sum", "_row")},
                                group="event_date")
        numbered = placed.withColumn("file", F.floor(F.coalesce("_before", F.lit(0)) / rows_per_file)).drop("_row", "_before")
        dealt = dealt.unionByName(numbered)
    # All rows of a file come to one task, which writes just that file.
    dealt.repartition("event_date", "file").sortWithinPartitions("event_date", "file", "event_ts").write.partitionBy(
        "event_date", "file").parquet(hidden)
    spark.createDataFrame(replaced, "event_date string, file string").withColumn("version", F.lit(version)).write.mode(
        "append").parquet(lists)

    make = spark._jvm.org.apache.hadoop.fs.Path
    store = make(hidden).getFileSystem(spark._jsc.hadoopConfiguration())
    for date in sorted({date for date, _ in replaced}):
        store.mkdirs(make(f"{compacted}/event_date={date}"))
        if not store.rename(make(f"{hidden}/event_date={date}"), make(f"{compacted}/event_date={date}/version={version}")):
            raise OSError(f"cannot show the compacted files of {date}")
