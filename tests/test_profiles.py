"""Laws of the profiles that have no exact statement: approximations and histogram sums."""

from pyspark.sql import functions as F

from data_paths import data_dir
from emporium.operators import envelope, profiles
from emporium.sources import tables


def silver(spark, scale="sf0.01"):
    return envelope.silver_events(tables.read_messages(spark, data_dir(scale))).cache()


def test_approx_daily_users_error_bounds(spark):
    events = silver(spark)
    exact = {r.event_date: r.n for r in events.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.event_date: r.approx_users for r in profiles.approx_daily_users(events).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_activity_quantiles_rank_bounds(spark):
    events = silver(spark)
    counts = sorted(r.c for r in profiles.events_per_user(events).collect())
    n = len(counts)
    for row in profiles.approx_activity_quantiles(events).collect():
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.events_per_user]
        lo, hi = (row.probability - 0.01) * n, (row.probability + 0.01) * n
        assert any(lo <= r <= hi for r in ranks), (row, lo, hi)


def test_histogram_counts_sum_to_users(spark):
    events = silver(spark)
    hist = profiles.user_activity_histogram(events).collect()
    assert len(hist) == 20
    assert sum(r.users for r in hist) == events.select("user_id").distinct().count()
    assert [r.bin for r in sorted(hist, key=lambda r: r.bin)] == list(range(1, 21))


def test_histogram_single_value(spark):
    # Made-up per-user counts, all equal.
    values = spark.createDataFrame([(5,), (5,), (5,)], "c long")
    rows = profiles.equal_width_histogram(values, "c", 20, count_name="users").collect()
    assert [(r.bin, r.bin_low, r.bin_high, r.users) for r in rows] == [(1, 5.0, 5.0, 3)]


def test_histogram_edges_follow_comparisons(spark):
    # Values chosen to sit exactly on bin edges of 0..20 in 20 bins.
    values = spark.createDataFrame([(float(v),) for v in range(21)], "c double")
    rows = {r.bin: r.users for r in profiles.equal_width_histogram(values, "c", 20, count_name="users").collect()}
    assert rows[20] == 2 and all(rows[b] == 1 for b in range(1, 20))


def test_missing_values_mandatory_columns_are_complete(spark):
    rows = {r.column_name: r for r in profiles.missing_values(silver(spark, "odd")).collect()}
    assert all(rows[c].null_count == 0 for c in ("event_ts", "user_id", "event_type", "item_id"))
    assert rows["price"].null_count > 0


def test_gold_by_type_sums_to_gold(spark):
    events = silver(spark)
    by_type = profiles.gold_minute_counts(events, by=["event_type"]).groupBy("window_start").agg(
        F.sum("event_count").alias("n"))
    total = profiles.gold_minute_counts(events).select("window_start", F.col("event_count").alias("n"))
    assert by_type.exceptAll(total).count() == 0 and total.exceptAll(by_type).count() == 0


def test_retail_missing_values_counts_every_line(spark):
    lines = tables.retail_lines(spark, data_dir("odd"))
    rows = profiles.missing_values(lines).collect()
    assert [r.column_name for r in rows] == lines.columns
    assert next(r for r in rows if r.column_name == "customer_id").null_count == lines.where(
        F.col("customer_id").isNull()).count()


def test_traffic_tables_equal_the_single_profiles(spark):
    events = silver(spark, "odd")
    for name, table in profiles.traffic_tables(events).items():
        single = getattr(profiles, name)(events)
        assert table.columns == single.columns
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, single.collect())), name
    assert all(table.isEmpty() for table in profiles.traffic_tables(events.limit(0)).values())
