"""The Bronze, Silver and Gold streaming layers.

* Bronze appends every landed record unchanged, malformed and repeated
  ones included.
* Silver parses Bronze with the batch Silver rules, bounds state with a
  10-minute event-time watermark, drops exact repeats within and across
  micro-batches, and writes files partitioned by ``event_date``. Records
  behind the watermark are dropped from Silver and stay in Bronze.
* Gold counts Silver events in one-minute tumbling windows (optionally by
  event type) and appends a window once the watermark has closed it.

Each layer is its own query with its own checkpoint and a file sink, whose
commit log makes every micro-batch land whole and exactly once; a
restarted query resumes from its checkpoint. Layers read the previous
layer's table root (never its files) as a stream, so only committed
batches are seen. A cap on landing files per trigger bounds the micro-batches
of all three.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from emporium.operators import envelope, profiles
from emporium.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from emporium.sources.landing import read_message_stream
from emporium.workspace import path_exists

WATERMARK_DELAY = "10 minutes"
GOLD_WINDOW = "1 minute"
# A query triggered this seldom takes one micro-batch when it starts, and then only waits.
ONE_BATCH = "36500 days"
# State store implementations a stateful layer can keep its state in.
STATE_STORES = {
    "hdfs": "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "rocksdb": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}
# Whether RocksDB keeps count of its rows, for which it looks up each one again before it is written or removed.
COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"


@dataclass(frozen=True)
class MedallionPaths:
    """Table and checkpoint folders of the three layers under one root."""

    root: str

    def table(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    def checkpoint(self, layer: str) -> str:
        return os.path.join(self.root, "_checkpoints", layer)


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stateful query: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _start(frame: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
           available_now: bool = True, processing_time: str | None = None,
           state_partitions: int | None = None, table_format: str = "parquet",
           state_store: str | None = None) -> StreamingQuery:
    """Start a file-sink query.

    ``state_partitions`` sets how many partitions a stateful query keeps its
    state in. A query takes the session's shuffle partitions when it first
    starts and keeps that number in its checkpoint for good (restarts reuse
    it), so the setting is applied only while the query starts.
    ``table_format`` is any file-sink format (``parquet`` by default, or a
    table format such as ``delta`` when its connector is installed).
    ``state_store`` (``hdfs`` or ``rocksdb``) is likewise fixed when the
    query first starts; RocksDB keeps large state off the JVM heap. Its rows
    are not counted, so the query's progress reports a total of 0, unless
    the session sets ``COUNT_STATE_ROWS``.
    """
    writer = frame.writeStream.format(table_format).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    settings = {}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    if state_store is not None:
        settings["spark.sql.streaming.stateStore.providerClass"] = STATE_STORES[state_store]
    conf = frame.sparkSession.conf
    if state_store == "rocksdb":
        settings[COUNT_STATE_ROWS] = conf.get(COUNT_STATE_ROWS, "false")
    previous = {key: conf.get(key, None) for key in settings}
    for key, value in settings.items():
        conf.set(key, value)
    try:
        return writer.start(path)
    finally:
        for key, value in previous.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def bronze_frame(spark: SparkSession, landing: str, fmt: str = "parquet",
                 max_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream with the Bronze columns, nothing parsed or filtered."""
    stream = read_message_stream(spark, landing, fmt=fmt, max_per_trigger=max_per_trigger)
    return stream.select(*BRONZE_SCHEMA.fieldNames())


def with_event_watermark(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bound streaming state by event time: rows more than ``delay`` behind the
    greatest event time seen in earlier micro-batches are dropped by the
    stateful operators that follow (they stay in Bronze)."""
    return events.withWatermark("event_ts", delay)


def silver_frame(bronze: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Streaming Silver: parsed, filtered, watermarked and deduplicated."""
    events = envelope.valid_events(bronze).select(*SILVER_COLUMNS)
    return envelope.deduplicate_events(with_event_watermark(events, delay), SILVER_COLUMNS)


def gold_frame(silver: DataFrame, by: list[str] | None = None, delay: str = WATERMARK_DELAY,
               duration: str = GOLD_WINDOW) -> DataFrame:
    """Streaming Gold: events per tumbling window, emitted once the window is closed."""
    return profiles.gold_minute_counts(with_event_watermark(silver, delay), by=by, duration=duration)


def write_bronze(spark: SparkSession, landing: str, paths: MedallionPaths, fmt: str = "parquet",
                 max_per_trigger: int | None = None, **trigger) -> StreamingQuery:
    frame = bronze_frame(spark, landing, fmt=fmt, max_per_trigger=max_per_trigger)
    return _start(frame, paths.table("bronze"), paths.checkpoint("bronze"), **trigger)


def write_bronze_batch(spark: SparkSession, landing: str, paths: MedallionPaths, fmt: str, max_per_trigger: int) -> bool:
    """Take one micro-batch of at most ``max_per_trigger`` landing files into Bronze; tell whether there was one."""
    query = write_bronze(spark, landing, paths, fmt=fmt, max_per_trigger=max_per_trigger,
                         available_now=False, processing_time=ONE_BATCH)
    try:
        while query.isActive and query.lastProgress is None:
            time.sleep(0.05)
        if query.exception():
            raise query.exception()
        return "addBatch" in query.lastProgress.durationMs
    finally:
        query.stop()


def write_silver(spark: SparkSession, paths: MedallionPaths, delay: str = WATERMARK_DELAY,
                 state_partitions: int | None = None, state_store: str | None = None,
                 **trigger) -> StreamingQuery:
    bronze = spark.readStream.schema(BRONZE_SCHEMA).parquet(paths.table("bronze"))
    return _start(silver_frame(bronze, delay), paths.table("silver"), paths.checkpoint("silver"),
                  partition_by=["event_date"], state_partitions=state_partitions, state_store=state_store,
                  **trigger)


def write_gold(spark: SparkSession, paths: MedallionPaths, by: list[str] | None = None, layer: str = "gold",
               delay: str = WATERMARK_DELAY, state_partitions: int | None = None, state_store: str | None = None,
               **trigger) -> StreamingQuery:
    silver = spark.readStream.schema(SILVER_SCHEMA).parquet(paths.table("silver"))
    return _start(gold_frame(silver, by=by, delay=delay), paths.table(layer), paths.checkpoint(layer),
                  state_partitions=state_partitions, state_store=state_store, **trigger)


def run_medallion(spark: SparkSession, landing: str, paths: MedallionPaths, fmt: str = "parquet",
                  max_per_trigger: int | None = None, layers: tuple[str, ...] = ("bronze", "silver", "gold"),
                  gold_by: dict[str, list[str] | None] | None = None,
                  state_partitions: int | None = None, state_store: str = "rocksdb") -> None:
    """Run the layers in order (Bronze, Silver, Gold) until each has caught up.

    Every query stops when it has consumed its input; calling this again
    resumes every layer from its checkpoint, so repeated calls after new data
    lands never lose or repeat rows. Stateful layers keep their state in
    ``state_partitions`` partitions (default: one per core) of the
    ``state_store`` implementation, both fixed when they first start.

    ``max_per_trigger`` bounds the micro-batches of all layers, however much
    input waits: Bronze takes so many landing files, oldest first, and Silver and Gold
    catch up with them before it takes more. A cap on Bronze's own files would
    not do, as the files of one micro-batch are in no order of arrival, and
    the watermark would pass records that are still to come.
    """
    gold_layers = gold_by if gold_by is not None else {"gold": None}
    state = {"state_partitions": state_partitions or default_state_partitions(spark), "state_store": state_store}

    def catch_up() -> None:
        if "silver" in layers:
            write_silver(spark, paths, **state).awaitTermination()
        for layer, by in gold_layers.items():
            if layer in layers:
                write_gold(spark, paths, by=by, layer=layer, **state).awaitTermination()

    if "bronze" in layers and max_per_trigger:
        if path_exists(spark, paths.table("bronze")):
            catch_up()  # with what an interrupted run left
        while write_bronze_batch(spark, landing, paths, fmt, max_per_trigger):
            catch_up()
        return
    if "bronze" in layers:
        write_bronze(spark, landing, paths, fmt=fmt).awaitTermination()
    catch_up()


def start_medallion(spark: SparkSession, landing: str, paths: MedallionPaths, fmt: str = "parquet",
                    max_per_trigger: int | None = None, interval: str = "1 minute",
                    state_partitions: int | None = None, state_store: str = "rocksdb") -> list[StreamingQuery]:
    """Start Bronze, Silver and Gold as continuous queries; return them.

    Each layer polls its input every ``interval`` and keeps running until
    stopped; each resumes from its own checkpoint when started again. With
    ``max_per_trigger``, input that waits already is first taken in bounded
    micro-batches, as :func:`run_medallion` does.
    """
    state = {"state_partitions": state_partitions or default_state_partitions(spark), "state_store": state_store}
    if max_per_trigger:
        run_medallion(spark, landing, paths, fmt=fmt, max_per_trigger=max_per_trigger, **state)
    trigger = {"available_now": False, "processing_time": interval}
    return [
        write_bronze(spark, landing, paths, fmt=fmt, max_per_trigger=max_per_trigger, **trigger),
        write_silver(spark, paths, **state, **trigger),
        write_gold(spark, paths, **state, **trigger),
    ]


def gold_schema(by: list[str] | None = None) -> StructType:
    extra = [StructField(c, StringType()) for c in (by or [])]
    return StructType([
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        *extra,
        StructField("event_count", LongType()),
        StructField("event_date", DateType()),
    ])


def read_layer_table(spark: SparkSession, paths: MedallionPaths, layer: str,
                     by: list[str] | None = None) -> DataFrame:
    """A layer's committed rows as a batch table (read through the sink's commit log)."""
    schema = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA}.get(layer) or gold_schema(by)
    return spark.read.schema(schema).parquet(paths.table(layer)).select(*schema.fieldNames())
