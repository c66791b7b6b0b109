"""Erasing customers: who goes, what stays, and that nothing comes back."""

import datetime as dt
import json
import os

import pytest

from emporium.operators import envelope, features, profiles
from emporium.schemas import BRONZE_SCHEMA
from emporium.sources import landing
from emporium.streaming import backfill, erasure
from emporium.streaming.medallion import MedallionPaths, read_layer_table, run_medallion
from emporium.workspace import path_exists, temporary_folder

T0 = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def message(user, minute, **changed):
    """A message made up for these tests."""
    fields = {"timestamp": f"2025-09-01T10:{minute:02}:00.000", "kullanici_id": user, "olay_tipi": "purchase",
              "ilgili_id": f"P{minute}", "raw_data": {"Quantity": 2, "Price": 1.5}}
    return json.dumps(fields | changed)


GONE = [
    message("77", 1), message("77", 1), message("77", 30), message(77, 2),
    message("77", 3, timestamp="yesterday"), message("77", 4, olay_tipi=None),
    '{"kullanici_id": "77", "olay_', "user 1770 called", '["77"]',
]
STAY = [
    message("770", 5), message("7", 6), message(" 77", 7), message("8", 8, ilgili_id="77"), message(None, 9, ilgili_id="77"),
    message("8", 8, ilgili_id="77"), message("8", 40), "{broken", "",
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    values = GONE + STAY + [None]
    rows = [(i, "made-up", T0 + dt.timedelta(minutes=i), value) for i, value in enumerate(values)]
    records = spark.createDataFrame(rows, BRONZE_SCHEMA)
    predictions = spark.createDataFrame([("77", 1.0), ("77", 1.0), ("770", 2.0), (None, 3.0)], "user_id string, prediction double")
    return erasure.create_layers(records, envelope.silver_events(records), predictions, str(tmp_path_factory.mktemp("store") / "all"))


def contents(spark, paths):
    return {name: sorted(map(repr, table.collect())) for name, table in erasure.read_layers(spark, paths).items()}


def test_only_the_customer_goes(spark, stored, tmp_path):
    before = contents(spark, stored)
    after = erasure.erase_customers(spark, stored, ["77"], str(tmp_path / "after"))
    tables = erasure.read_layers(spark, after)
    assert sorted(r.value or "" for r in tables["bronze"].collect()) == sorted(STAY + [""])
    remaining = envelope.silver_events(tables["bronze"])
    assert sorted(remaining.collect()) == sorted(tables["silver"].collect())
    assert [r for r in before["silver"] if "user_id='77'" not in r] == contents(spark, after)["silver"]
    assert sorted(profiles.gold_minute_counts(remaining).collect()) == sorted(tables["gold"].collect())
    assert sorted(features.build_feature_table(remaining).collect()) == sorted(tables["feature_table"].collect())
    assert sorted(r.prediction for r in tables["predictions"].collect()) == [2.0, 3.0]
    assert contents(spark, stored) == before  # the old layers are as they were


def test_no_stored_file_keeps_the_customer(spark, stored, tmp_path):
    root = str(tmp_path / "after")
    erasure.erase_customers(spark, stored, ["77"], root)
    files = [os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    assert files
    for file in files:
        table = spark.read.parquet(file)
        if "user_id" in table.columns:
            assert table.where("user_id = '77'").isEmpty()
        if "value" in table.columns:
            assert not set(GONE) & {r.value for r in table.collect()}


def test_erasing_again_or_nobody_changes_nothing(spark, stored, tmp_path):
    assert contents(spark, erasure.erase_customers(spark, stored, [], str(tmp_path / "none"))) == contents(spark, stored)
    once = erasure.erase_customers(spark, stored, ["77"], str(tmp_path / "once"))
    twice = erasure.erase_customers(spark, once, ["77"], str(tmp_path / "twice"))
    assert contents(spark, twice) == contents(spark, once)
    everyone = erasure.erase_customers(spark, once, ["770", "7", " 77", "8"], str(tmp_path / "everyone"))
    left = contents(spark, everyone)
    assert left["silver"] == left["gold"] == left["feature_table"] == [] and len(left["bronze"]) == 4


def test_streams_bring_nothing_back(spark, stored, tmp_path):
    after = erasure.erase_customers(spark, stored, ["77"], str(tmp_path / "after"))
    before = contents(spark, after)
    erasure.resume_bronze(spark, after)
    assert backfill.merge_into_silver(spark, envelope.silver_events(read_layer_table(spark, after, "bronze")), after.table("silver")) == 0
    assert contents(spark, after) == before

    anew = MedallionPaths(str(tmp_path / "anew"))
    run_medallion(spark, after.table("landing"), anew)
    assert read_layer_table(spark, anew, "bronze").count() == len(STAY) + 1
    assert read_layer_table(spark, anew, "silver").where("user_id = '77'").isEmpty()

    # A customer who comes back is taken in like any other.
    new = spark.createDataFrame([(99, "made-up", T0 + dt.timedelta(days=1), message("77", 50))], BRONZE_SCHEMA)
    landing.publish_messages(new, after.table("landing"), fmt="parquet")
    erasure.resume_bronze(spark, after)
    assert read_layer_table(spark, after, "bronze").count() == len(STAY) + 2


def test_temporary_folder_goes_with_its_block(spark):
    with pytest.raises(ValueError):
        with temporary_folder(spark, "made-up") as folder:
            spark.range(3).write.parquet(f"{folder}/rows")
            assert path_exists(spark, folder)
            raise ValueError("made-up failure inside the block")
    assert not path_exists(spark, folder)
