"""The landing area between message producers and the Bronze stream.

Messages land either on a Kafka topic or in a folder. A folder holds JSON
lines (``text``, one message per line, value only) or Parquet files with
the full landing record (``record_id``, ``source``, ``arrival_ts``,
``value``). Each publish appends new files, so a file stream sees every
publish as new input, in the order the publishes happened.

The Kafka paths need the Spark Kafka connector on the classpath; it is not
bundled and those paths are untested here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.schemas import BRONZE_SCHEMA

# Most records that a replay lands at a time, and so about the most that a stream behind it takes in one micro-batch.
RECORDS_PER_PUBLISH = 50_000_000


def publish_messages(messages: DataFrame, target: str, fmt: str = "text",
                     max_records_per_file: int | None = None, **options: str) -> None:
    """Append messages to a landing folder, or send them to a Kafka topic.

    ``fmt="text"`` writes the ``value`` column as JSON lines;
    ``fmt="parquet"`` writes every column; ``fmt="kafka"`` sends ``value``
    to the topic named by ``target`` (``kafka.bootstrap.servers`` must be
    among ``options``). ``max_records_per_file`` caps each landed file, so a
    stream reading ``k`` files per trigger takes at most ``k`` times that
    many messages per micro-batch.
    """
    if max_records_per_file:
        options = {**options, "maxRecordsPerFile": str(max_records_per_file)}
    if fmt == "kafka":
        writer = messages.select(F.col("value").cast("string")).write.format("kafka").option("topic", target)
        writer.options(**options).save()
        return
    if fmt == "text":
        messages.select("value").write.mode("append").options(**options).text(target)
        return
    messages.write.mode("append").options(**options).format(fmt).save(target)


def read_landing(spark: SparkSession, path: str, fmt: str = "text",
                 schema: StructType = BRONZE_SCHEMA) -> DataFrame:
    """Read a landing folder as a batch table."""
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.schema(schema).format(fmt).load(path)


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    max_per_trigger: int | None = None,
    schema: StructType = BRONZE_SCHEMA,
    **options: str,
) -> DataFrame:
    """Read landed messages as an unbounded table.

    ``max_per_trigger`` caps each micro-batch: files for a folder source,
    offsets for Kafka. Folder sources take files oldest first.
    """
    reader = spark.readStream.options(**options)
    if fmt == "kafka":
        reader = reader.format("kafka").option("subscribe", source)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        raw = reader.load()
        return raw.select(
            F.col("offset").alias("record_id"),
            F.concat(F.col("topic"), F.lit("-"), F.col("partition").cast("string")).alias("source"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    if fmt == "text":
        return reader.text(source)
    return reader.schema(schema).format(fmt).load(source)


def arrival_slices(messages: DataFrame, slices: int, column: str = "arrival_ts") -> list:
    """``slices - 1`` instants that split ``messages`` into parts of about equal size
    by ``column`` (approximate quantiles, one aggregate)."""
    if slices <= 1:
        return []
    probs = [i / slices for i in range(1, slices)]
    row = messages.agg(F.percentile_approx(F.unix_micros(column), probs, 10_000).alias("q")).first()
    bounds = sorted(set(row["q"] or []))
    return bounds


def replay_by_arrival(messages: DataFrame, target: str, slices: int = 4, fmt: str = "parquet",
                      column: str = "arrival_ts", most_records: int = RECORDS_PER_PUBLISH):
    """Re-land stored records into a landing folder in arrival order.

    The records are cut into ``slices`` consecutive arrival ranges, or more if
    a range would hold over ``most_records``, and each range is appended as its own publish, oldest first, so a file stream
    reading ``target`` meets them in arrival order. Each publish is spread
    evenly over at least as many files as the cluster has cores, though its
    records may all come from one file of a table stored in arrival order. Yields after each
    publish, so callers can let their streams catch up in between, as they
    would while a producer is landing data.
    """
    bounds = arrival_slices(messages, max(slices, -(-messages.count() // most_records)), column)
    edges = [None, *bounds, None]
    cores = messages.sparkSession.sparkContext.defaultParallelism
    files = max(cores, messages.rdd.getNumPartitions() // (len(edges) - 1))
    for lo, hi in zip(edges[:-1], edges[1:]):
        part = messages
        if lo is not None:
            part = part.where(F.col(column) >= F.timestamp_micros(F.lit(lo)))
        if hi is not None:
            part = part.where(F.col(column) < F.timestamp_micros(F.lit(hi)))
        publish_messages(part.repartition(files, "record_id", column), target, fmt=fmt)
        yield lo, hi
