"""Streaming layers: Bronze is exact, Silver and Gold stay within the watermark
bounds, restarts add nothing, and the Silver backfill is insert-only."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.operators import arrivals, envelope, profiles
from emporium.plans import streams
from emporium.sources import landing, tables
from emporium.streaming import backfill, compaction, gold_refresh
from emporium.streaming import medallion as medallion_module
from emporium.streaming.medallion import STATE_STORES, MedallionPaths, read_layer_table, run_medallion
from emporium.workspace import run_folder

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def medallion(spark):
    paths = streams.replay_medallion(spark, data_dir(SCALE), ("bronze", "silver", "gold"))
    return paths


def test_bronze_holds_every_record_once(spark, medallion):
    bronze = read_layer_table(spark, medallion, "bronze")
    source = tables.read_messages(spark, data_dir(SCALE))
    assert bronze.count() == source.count()
    assert bronze.exceptAll(source).count() == 0 and source.exceptAll(bronze).count() == 0


def test_silver_stream_within_watermark_bounds(spark, medallion):
    silver = read_layer_table(spark, medallion, "silver")
    messages = tables.read_messages(spark, data_dir(SCALE))
    batch = envelope.silver_events(messages)
    required = arrivals.required_events(messages)
    assert 0 < required.count() < batch.count() and required.exceptAll(batch).count() == 0
    assert silver.count() == silver.distinct().count()
    assert silver.exceptAll(batch).count() == 0
    assert required.exceptAll(silver).count() == 0


def test_gold_stream_only_closed_windows(spark, medallion):
    gold = read_layer_table(spark, medallion, "gold")
    silver = read_layer_table(spark, medallion, "silver")
    limit = silver.agg((F.max("event_ts") - F.expr("INTERVAL 10 MINUTES")).alias("w")).first().w
    assert gold.where(F.col("window_end") > F.lit(limit)).count() == 0
    batch = profiles.gold_minute_counts(silver).select("window_start", F.col("event_count").alias("batch_count"))
    joined = gold.join(batch, "window_start", "left")
    assert joined.where(F.col("batch_count").isNull() | (F.col("event_count") > F.col("batch_count"))).count() == 0
    assert gold.count() > 0


def test_restart_without_new_data_adds_nothing(spark, medallion):
    before = {layer: read_layer_table(spark, medallion, layer).count() for layer in ("bronze", "silver", "gold")}
    run_medallion(spark, medallion.table("landing"), medallion)
    after = {layer: read_layer_table(spark, medallion, layer).count() for layer in ("bronze", "silver", "gold")}
    assert before == after


def test_medallion_counts(spark):
    counts = {r.layer: r.row_count for r in streams.medallion_restart(spark, data_dir(SCALE)).collect()}
    messages = tables.read_messages(spark, data_dir(SCALE))
    assert counts["bronze"] == messages.count()
    assert counts["silver"] <= envelope.silver_events(messages).count()
    assert 0 < counts["gold"] <= profiles.gold_minute_counts(envelope.silver_events(messages)).count()


def test_gold_by_type_sums_to_gold(spark):
    layers = {"gold": None, "gold_by_type": ["event_type"]}
    paths = streams.replay_medallion(spark, data_dir(SCALE), ("bronze", "silver", *layers), gold_by=layers)
    gold = read_layer_table(spark, paths, "gold").select("window_start", "event_count")
    by_type = read_layer_table(spark, paths, "gold_by_type", by=["event_type"])
    summed = by_type.groupBy("window_start").agg(F.sum("event_count").alias("event_count"))
    assert by_type.where(F.col("event_type").isNull()).count() == 0
    assert gold.count() > 0
    assert summed.exceptAll(gold).count() == 0 and gold.exceptAll(summed).count() == 0


def test_backfill_merge_is_exact_and_idempotent(spark):
    folder = data_dir(SCALE)
    merged = streams.silver_backfill_merge(spark, folder)
    batch = envelope.silver_events(tables.read_messages(spark, folder))
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0

    path = run_folder(spark, "backfill-test")
    messages = tables.read_messages(spark, folder)
    early = messages.where(F.col("arrival_ts") < F.lit("2025-10-01 00:00:00").cast("timestamp"))
    backfill.create_silver(envelope.silver_events(early), path)
    assert backfill.merge_into_silver(spark, envelope.silver_events(messages), path) > 0
    assert backfill.merge_into_silver(spark, envelope.silver_events(messages), path) == 0
    again = backfill.read_silver_table(spark, path)
    assert again.count() == batch.count() and again.exceptAll(batch).count() == 0


def test_backfill_completes_a_streamed_table(spark, medallion, monkeypatch):
    path, messages = medallion.table("silver"), tables.read_messages(spark, data_dir(SCALE))
    batch = envelope.silver_events(messages)
    before = backfill.read_silver_table(spark, path).count()

    def fail(*_):
        raise OSError("made-up failure before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(backfill, "publish", fail)
        with pytest.raises(OSError):
            backfill.merge_into_silver(spark, batch, path)
    assert backfill.read_silver_table(spark, path).count() == before
    assert backfill.merge_into_silver(spark, batch, path) == batch.count() - before
    assert backfill.merge_into_silver(spark, batch, path) == 0
    whole = backfill.read_silver_table(spark, path)
    assert whole.exceptAll(batch).count() == 0 and batch.exceptAll(whole).count() == 0
    assert read_layer_table(spark, medallion, "silver").count() == before


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_gold_refresh_counts_each_merge_once(spark, monkeypatch):
    messages = tables.read_messages(spark, data_dir(SCALE))
    root = run_folder(spark, "gold-refresh-test")
    silver, gold = f"{root}/silver", f"{root}/gold"
    parts = [messages.where(F.col("record_id") % 3 <= k) for k in range(3)]
    backfill.create_silver(envelope.silver_events(parts[0]), silver)
    gold_refresh.create_gold(spark, silver, gold)
    assert gold_refresh.refresh_gold(spark, silver, gold).isEmpty()

    counts = [profiles.gold_minute_counts(envelope.silver_events(part)) for part in parts]
    assert same(gold_refresh.read_gold_table(spark, gold), counts[0])
    for part in parts[1:]:  # both merges wait for one refresh
        assert backfill.merge_into_silver(spark, envelope.silver_events(part), silver) > 0

    def fail(*_):
        raise OSError("made-up failure before publishing")

    with monkeypatch.context() as patched:
        patched.setattr(backfill, "publish", fail)
        with pytest.raises(OSError):
            gold_refresh.refresh_gold(spark, silver, gold)
    assert same(gold_refresh.read_gold_table(spark, gold), counts[0])

    changed = gold_refresh.refresh_gold(spark, silver, gold)
    assert same(gold_refresh.read_gold_table(spark, gold), counts[2])
    before = counts[0].select("window_start", F.col("event_count").alias("n"))
    expected = counts[2].join(before, "window_start", "left").withColumn("previous_count", F.coalesce("n", F.lit(0)))
    expected = expected.where("event_count > previous_count").select(*changed.columns)
    assert not changed.isEmpty() and same(changed, expected)
    assert gold_refresh.refresh_gold(spark, silver, gold).isEmpty()


def test_gold_stream_takes_merged_rows(spark, medallion):
    """A streamed Gold table gets the rows that a backfill adds to streamed Silver."""
    silver, gold = medallion.table("silver"), medallion.table("gold")
    backfill.merge_into_silver(spark, envelope.silver_events(tables.read_messages(spark, data_dir(SCALE))), silver)
    streamed = gold_refresh.read_gold_table(spark, gold).agg(F.sum("event_count")).first()[0]
    changed = gold_refresh.refresh_gold(spark, silver, gold)
    added = changed.agg(F.sum(F.col("event_count") - F.col("previous_count"))).first()[0]
    merged = backfill.read_silver_table(spark, silver).count() - read_layer_table(spark, medallion, "silver").count()
    assert added == merged > 0
    assert gold_refresh.read_gold_table(spark, gold).agg(F.sum("event_count")).first()[0] == streamed + merged


def test_compaction_keeps_rows_and_streams(spark, monkeypatch):
    messages = tables.read_messages(spark, data_dir(SCALE))
    batch = envelope.silver_events(messages)
    paths = MedallionPaths(run_folder(spark, "compaction-test"))
    silver, report = paths.table("silver"), None
    for k, _ in enumerate(landing.replay_by_arrival(messages, paths.table("landing"), slices=3)):
        run_medallion(spark, paths.table("landing"), paths)
        if k == 1:  # between two runs of the streams
            late = batch.where(F.col("event_date") < "2025-09-20")
            backfill.merge_into_silver(spark, late, silver)
            before = backfill.read_silver_table(spark, silver)
            rows = before.collect()

            def fail(*_):
                raise OSError("made-up failure before new files are shown")

            with monkeypatch.context() as patched:
                patched.setattr(compaction.uuid, "uuid4", fail)
                with pytest.raises(OSError):
                    backfill.compact_silver(spark, silver, 10)
            report = {r.event_date: r for r in backfill.compact_silver(spark, silver, 10).collect()}
            after = backfill.read_silver_table(spark, silver).collect()
            assert Counter(after) == Counter(rows) == Counter(before.collect())  # who had listed the old files still reads them
            assert all(r.files_after == -(-r.row_count // 10) for r in report.values())
            assert any(r.files_before != r.files_after for r in report.values())
            again = backfill.compact_silver(spark, silver, 10).collect()
            assert all(r.files_before == r.files_after == report[r.event_date].files_after for r in again)
    assert backfill.read_silver_table(spark, silver).count() > len(rows)
    backfill.merge_into_silver(spark, batch, silver)
    assert {r.files_after for r in backfill.compact_silver(spark, silver).collect()} == {1}
    assert same(backfill.read_silver_table(spark, silver), batch)
    streamed = read_layer_table(spark, paths, "silver")
    gold = read_layer_table(spark, paths, "gold").select("window_start", "event_count")
    assert gold.count() > 0 and gold.exceptAll(profiles.gold_minute_counts(streamed).select(*gold.columns)).isEmpty()


def test_silver_stream_bounds_on_odd_tables(spark):
    folder = data_dir("odd")
    silver = streams.silver_stream(spark, folder)
    messages = tables.read_messages(spark, folder)
    batch = envelope.silver_events(messages)
    required = arrivals.required_events(messages)
    assert silver.count() == silver.distinct().count()
    assert silver.exceptAll(batch).count() == 0
    assert required.exceptAll(silver).count() == 0


def test_one_micro_batch_equals_batch(spark):
    folder = data_dir(SCALE)
    paths = streams.replay_medallion(spark, folder, ("bronze", "silver", "gold"), slices=1)
    silver = read_layer_table(spark, paths, "silver")
    batch = envelope.silver_events(tables.read_messages(spark, folder))
    assert silver.exceptAll(batch).count() == 0 and batch.exceptAll(silver).count() == 0
    limit = batch.agg((F.max("event_ts") - F.expr("INTERVAL 10 MINUTES")).alias("w")).first().w
    closed = profiles.gold_minute_counts(batch).where(F.col("window_end") <= F.lit(limit))
    gold = read_layer_table(spark, paths, "gold")
    assert gold.exceptAll(closed).count() == 0 and closed.exceptAll(gold).count() == 0


def test_continuous_layers_catch_up(spark):
    from emporium.sources import landing
    from emporium.streaming.medallion import MedallionPaths, start_medallion

    folder = data_dir(SCALE)
    messages = tables.read_messages(spark, folder)
    paths = MedallionPaths(run_folder(spark, "continuous"))
    for _ in landing.replay_by_arrival(messages, paths.table("landing"), slices=1):
        pass
    queries = start_medallion(spark, paths.table("landing"), paths, interval="1 second")
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    bronze = read_layer_table(spark, paths, "bronze")
    assert bronze.count() == messages.count()
    silver = read_layer_table(spark, paths, "silver")
    assert silver.count() == silver.distinct().count()
    assert silver.exceptAll(envelope.silver_events(messages)).count() == 0


def test_waiting_input_is_taken_in_bounded_batches(spark, monkeypatch):
    """Streams that meet all input at once, and are interrupted, give what streams that kept up give."""
    messages = tables.read_messages(spark, data_dir(SCALE))
    bounds = [None, *landing.arrival_slices(messages, 4), None]
    micros = F.unix_micros("arrival_ts")
    kept_up, behind = (MedallionPaths(run_folder(spark, name)) for name in ("kept-up", "behind"))
    for low, high in zip(bounds, bounds[1:]):
        part = messages.where((micros >= low if low else F.lit(True)) & (micros < high if high else F.lit(True))).coalesce(1)
        for paths in (kept_up, behind):
            landing.publish_messages(part, paths.table("landing"), fmt="parquet")
        run_medallion(spark, kept_up.table("landing"), kept_up)

    write_gold, calls = medallion_module.write_gold, []

    def fail_once(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise OSError("made-up failure between two layers")
        return write_gold(*args, **kwargs)

    monkeypatch.setattr(medallion_module, "write_gold", fail_once)
    with pytest.raises(OSError):
        run_medallion(spark, behind.table("landing"), behind, max_per_trigger=1)
    assert 0 < read_layer_table(spark, behind, "bronze").count() < messages.count()
    run_medallion(spark, behind.table("landing"), behind, max_per_trigger=1)
    assert len(calls) == 5  # one for each landed file, and the one that failed
    for layer in ("bronze", "silver", "gold"):
        assert same(read_layer_table(spark, kept_up, layer), read_layer_table(spark, behind, layer))
    assert not same(read_layer_table(spark, behind, "silver"), envelope.silver_events(messages))  # some came too late


def test_large_tables_are_replayed_in_more_parts(spark, tmp_path):
    messages = tables.read_messages(spark, data_dir(SCALE))
    most = messages.count() // 10
    parts = list(landing.replay_by_arrival(messages, str(tmp_path / "landing"), slices=2, most_records=most))
    assert len(parts) >= 10
    assert landing.read_landing(spark, str(tmp_path / "landing"), fmt="parquet").count() == messages.count()


def test_state_stores_give_the_same_layers(spark, tmp_path):
    messages = tables.read_messages(spark, data_dir(SCALE))
    batch = envelope.silver_events(messages)
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    for store in STATE_STORES:
        paths = MedallionPaths(str(tmp_path / store))
        landing.publish_messages(messages, paths.table("landing"), fmt="parquet")
        run_medallion(spark, paths.table("landing"), paths, state_store=store)
        assert same(read_layer_table(spark, paths, "silver"), batch)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before


def test_state_rows_are_counted_only_on_request(spark, tmp_path):
    """Counting makes RocksDB look up every row again before it is written or removed."""
    messages = tables.read_messages(spark, data_dir(SCALE))
    setting = medallion_module.COUNT_STATE_ROWS
    layers = []
    for wanted in (None, "true"):
        paths = MedallionPaths(str(tmp_path / str(wanted)))
        landing.publish_messages(messages, paths.table("landing"), fmt="parquet")
        medallion_module.write_bronze(spark, paths.table("landing"), paths).awaitTermination()
        if wanted:
            spark.conf.set(setting, wanted)
        try:
            query = medallion_module.write_silver(spark, paths, state_store="rocksdb")
            query.awaitTermination()
            assert spark.conf.get(setting, None) == wanted
        finally:
            spark.conf.unset(setting)
        state = query.recentProgress[0].stateOperators[0]
        assert state.numRowsUpdated > 0 and state.numRowsTotal == (state.numRowsUpdated if wanted else 0)
        layers.append(read_layer_table(spark, paths, "silver"))
    assert same(*layers)


def test_replayed_files_are_even(spark, tmp_path):
    """A table stored in arrival order has each arrival range in few of its files."""
    stored = str(tmp_path / "stored")
    tables.read_messages(spark, data_dir(SCALE)).repartitionByRange(16, "arrival_ts").write.option("maxRecordsPerFile", 0).parquet(stored)
    messages = spark.read.option("maxPartitionBytes", 1).parquet(stored)
    target = str(tmp_path / "landing")
    for _ in landing.replay_by_arrival(messages, target, slices=4):
        pass
    rows = [r["count"] for r in spark.read.parquet(target).groupBy(F.input_file_name()).count().collect()]
    assert sum(rows) == messages.count() and max(rows) < 2 * sum(rows) / (4 * spark.sparkContext.defaultParallelism)


def test_merge_compares_rows_once(spark, monkeypatch):
    messages = tables.read_messages(spark, data_dir(SCALE))
    path, written = run_folder(spark, "merge-once"), []
    backfill.create_silver(envelope.silver_events(messages.where("record_id % 2 = 0")), path)
    write = backfill.layers.write_silver
    monkeypatch.setattr(backfill.layers, "write_silver", lambda rows, to: (written.append(rows), write(rows, to)))
    assert backfill.merge_into_silver(spark, envelope.silver_events(messages), path) > 0
    assert "Join" not in written[0]._jdf.queryExecution().toString()


def test_compaction_orders_only_dates_of_several_files(spark, monkeypatch):
    path = run_folder(spark, "compaction-order")
    batch = envelope.silver_events(tables.read_messages(spark, data_dir(SCALE)))
    backfill.create_silver(batch, path)
    sizes = sorted(r["count"] for r in batch.groupBy("event_date").count().collect())
    limit, ordered = sizes[len(sizes) // 2], []
    place = compaction.running_before
    monkeypatch.setattr(compaction, "running_before", lambda rows, *a, **k: (ordered.append(rows.count()), place(rows, *a, **k))[1])
    report = backfill.compact_silver(spark, path, limit).collect()
    assert all(r.files_after == -(-r.row_count // limit) for r in report)
    assert sum(ordered) <= sum(n for n in sizes if n > limit)
    assert same(backfill.read_silver_table(spark, path), batch)
