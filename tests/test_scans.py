"""Distributed helpers against brute-force results on small made-up data."""

import datetime as dt
import random

from pyspark.sql import functions as F

from emporium.operators import scans

UTC = dt.timezone.utc


def test_first_by_hash_equals_sorting(spark):
    # Made-up scores: one group holds most rows, others are small, and rows repeat.
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 50), i % 2900) for i in range(3000)]
    rows += [(f"g{g}", rng.randint(0, 50), i) for g in range(5) for i in range(g * 10)]
    df = spark.createDataFrame(rows, "grp string, score int, id int")
    hashed = df.withColumn("h", F.xxhash64(*df.columns)).collect()
    for k in (1, 20, 40, 2999):
        expected = []
        for grp in {r[0] for r in rows}:
            mine = sorted((r for r in hashed if r.grp == grp), key=lambda r: (r.h, r.score, r.id))
            expected.extend(tuple(r)[:3] for r in mine[:k])
        assert sorted(tuple(r) for r in scans.first_by_hash(df.repartition(9), "grp", k).collect()) == sorted(expected)


def test_running_by_day_matches_direct_running_values(spark):
    # Made-up per-minute counts over three days, with gaps.
    start = dt.datetime(2025, 9, 1, 23, 50, tzinfo=UTC)
    minutes = sorted({start + dt.timedelta(minutes=m) for m in random.Random(3).sample(range(3 * 1440), 300)})
    values = [(t, (i * 37) % 11) for i, t in enumerate(minutes)]
    df = spark.createDataFrame(values, "minute_start timestamp, n long")
    summed = {r.minute_start: r.total for r in scans.running_by_day(
        df, "minute_start", "n", "sum", inclusive=True, out="total").collect()}
    maxed = {r.minute_start: r.prior for r in scans.running_by_day(
        df, "minute_start", "n", "max", inclusive=False, out="prior").collect()}
    running, best = 0, None
    for t, n in values:
        key = t.astimezone(UTC).replace(tzinfo=None)
        running += n
        assert summed[key] == running
        assert maxed[key] == best
        best = n if best is None else max(best, n)


def test_broadcast_if_small_keeps_rows(spark):
    # Made-up per-group statistics.
    stats = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "grp string, v double")
    small = scans.broadcast_if_small(stats, max_rows=10)
    large = scans.broadcast_if_small(stats, max_rows=1)
    assert sorted(small.collect()) == sorted(stats.collect()) == sorted(large.collect())


def test_running_before_matches_loops(spark):
    # Made-up values: one group holds most rows, and values may be missing.
    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.choice([None, rng.randint(-50, 50)])) for i in range(2000)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "grp string, id int, v long").repartition(5)
    for group in (None, "grp"):
        got = scans.running_before(df, ["id"], {"total": ("sum", "v"), "most": ("max", "v")}, group=group)
        assert got.columns == [*df.columns, "total", "most"]
        found = {r.id: (r.total, r.most) for r in got.collect()}
        seen = {}
        for grp, i, v in rows:
            before = seen.setdefault(grp if group else 0, [])
            assert found[i] == ((sum(before), max(before)) if before else (None, None))
            if v is not None:
                before.append(v)
        assert len(found) == len(rows)


def test_ranges_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(scans, "ROWS_PER_RANGE", 100)
    stored, store = [], scans.materialize
    monkeypatch.setattr(scans, "materialize", lambda *a: (stored.append(store(*a)), stored[-1])[1])
    placed = scans.running_before(spark.range(5000), ["id"], {"latest": ("max", "id")})
    assert placed.where("latest = id - 1").count() == 4999
    assert max(r["count"] for r in stored[0].groupBy("_range").count().collect()) < 400
