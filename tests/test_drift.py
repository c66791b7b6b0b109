"""Drift between groups of users against plain loops, on made-up features."""

import random

import pytest

from emporium.operators.drift import feature_drift


def test_distance_and_means(spark):
    rng = random.Random(6)
    groups = [[(rng.randint(0, 9), rng.random()) for _ in range(n)] for n in (70, 45)]
    frames = [spark.createDataFrame(rows, "x long, y double") for rows in groups]
    got = {r.Feature: r for r in feature_drift(*frames, ["x", "y"]).collect()}
    for k, name in enumerate("xy"):
        train, current = ([row[k] for row in rows] for rows in groups)
        share = lambda values, x: sum(v <= x for v in values) / len(values)
        distance = max(abs(share(train, x) - share(current, x)) for x in train + current)
        r = got[name]
        assert (r.train_users, r.current_users) == (70, 45)
        assert [r.train_mean, r.current_mean, r.distance] == pytest.approx([sum(train) / 70, sum(current) / 45, distance])


def test_equal_and_empty_groups(spark):
    some = spark.createDataFrame([(1, 2.0), (1, 3.0)], "x long, y double")
    assert {r.distance for r in feature_drift(some, some, ["x", "y"]).collect()} == {0.0}
    rows = feature_drift(some, some.limit(0), ["x", "y"]).collect()
    assert [(r.train_users, r.current_users, r.current_mean, r.distance) for r in rows] == [(2, 0, None, None)] * 2
    assert feature_drift(some.limit(0), some.limit(0), ["x", "y"]).count() == 2
