"""Stored layers: schema evolution, CSV round trip, long comparison form."""

from pyspark.sql import functions as F

from emporium.ml.training import comparison_long
from emporium.schemas import COMPARISON_SCHEMA
from emporium.sources import layers


def test_read_evolved_fills_missing_column(spark, tmp_path):
    # Made-up rows written before and after a column was added.
    old = spark.createDataFrame([("a", 1)], "user_id string, n int")
    new = spark.createDataFrame([("b", 2, "Belgium")], "user_id string, n int, country string")
    old.write.parquet(str(tmp_path / "old"))
    new.write.parquet(str(tmp_path / "new"))
    rows = {r.user_id: r.country for r in layers.read_evolved(spark, [str(tmp_path / "old"), str(tmp_path / "new")]).collect()}
    assert rows == {"a": None, "b": "Belgium"}


def test_results_csv_round_trip(spark, tmp_path):
    # A made-up comparison row.
    results = spark.createDataFrame([("Linear_Regression", 1.5, 0.5, None, 53.25, 17.75)], COMPARISON_SCHEMA)
    layers.export_results(results, str(tmp_path / "csv"))
    back = layers.load_results(spark, str(tmp_path / "csv"))
    assert back.collect() == results.collect()
    header = next(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")).read_text().splitlines()[0]
    assert header == ",".join(COMPARISON_SCHEMA.fieldNames())


def test_comparison_long_keeps_null_metrics(spark):
    # A made-up comparison row with a missing R2.
    results = spark.createDataFrame([("GBT_Regressor", 2.0, 1.0, None, 71.0, 35.5)], COMPARISON_SCHEMA)
    rows = {r.metric: r.value for r in comparison_long(results).collect()}
    assert rows == {"RMSE": 2.0, "MAE": 1.0, "R2": None}
    assert comparison_long(results).where(F.col("Model") != "GBT_Regressor").count() == 0


def test_publish_caps_messages_per_file(spark, tmp_path):
    import os

    from emporium.sources import landing

    # Made-up message values for the test.
    messages = spark.createDataFrame([(f'{{"n": {i}}}',) for i in range(25)], "value string").coalesce(1)
    landing.publish_messages(messages, str(tmp_path / "landing"), max_records_per_file=10)
    files = [f for f in os.listdir(tmp_path / "landing") if f.startswith("part-")]
    assert len(files) == 3
    assert sorted(r.value for r in landing.read_landing(spark, str(tmp_path / "landing")).collect()) == sorted(
        r.value for r in messages.collect())
