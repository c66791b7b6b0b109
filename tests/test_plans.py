"""Physical-plan properties the jobs rely on for scale."""

import contextlib
import io

import pytest

from data_paths import data_dir
from emporium.operators import arrivals, envelope, features
from emporium.plans import ingest, profiling, tracking
from emporium.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_silver_parses_each_message_once(spark):
    text = plan_text(envelope.silver_events(tables.read_messages(spark, data_dir("sf0.01"))))
    assert text.count("parseJson") == 1


def test_feature_table_has_no_cartesian_join(spark):
    events = envelope.silver_events(tables.read_messages(spark, data_dir("sf0.01")))
    text = plan_text(features.build_feature_table(events))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_as_of_filter_reaches_the_scan(spark):
    text = plan_text(ingest.bronze_as_of(spark, data_dir("sf0.01")))
    pushed = [line for line in text.splitlines() if line.strip().startswith("PushedFilters")]
    assert pushed and "arrival_ts" in pushed[0]


@pytest.mark.parametrize("job", [
    ingest.silver_events, ingest.late_arrivals, profiling.hourly_traffic,
    profiling.user_activity_histogram, tracking.residual_density, tracking.actual_vs_predicted,
])
def test_no_python_evaluation(spark, job):
    text = plan_text(job(spark, data_dir("sf0.01")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_backfill_reads_only_touched_partitions(spark):
    from pyspark.sql import functions as F

    from emporium.streaming import backfill
    from emporium.workspace import materialize, run_folder

    messages = tables.read_messages(spark, data_dir("sf0.001"))
    path = run_folder(spark, "plan-backfill")
    split = F.lit("2025-11-20 00:00:00").cast("timestamp")
    backfill.create_silver(envelope.silver_events(messages.where(F.col("arrival_ts") < split)), path)
    late = materialize(envelope.silver_events(messages.where(F.col("arrival_ts") >= split)))
    text = plan_text(backfill.new_rows(late, backfill.read_silver_table(spark, path)))
    filters = [line for line in text.splitlines() if line.strip().startswith("PartitionFilters")]
    assert any("event_date" in line and (" IN (" in line or " INSET " in line) for line in filters)


def test_filters_do_not_read_fields_again(spark):
    plan = envelope.valid_events(tables.read_messages(spark, data_dir("sf0.01")))._jdf.queryExecution().optimizedPlan()
    assert sum("schemaOfVariant" in line for line in plan.toString().splitlines()) == 1


def test_message_fields_are_taken_out_together(spark):
    plan = envelope.parse_envelope(tables.read_messages(spark, data_dir("sf0.01")))._jdf.queryExecution().optimizedPlan()
    assert "['" not in plan.toString()  # no search by path for each field


@pytest.mark.parametrize("job", [ingest.late_arrivals, ingest.silver_stream_required_rows])
def test_arrival_order_starts_from_parsed_rows(spark, monkeypatch, job):
    ordered, place = [], arrivals.running_before
    monkeypatch.setattr(arrivals, "running_before", lambda rows, *a, **k: (ordered.append(rows), place(rows, *a, **k))[1])
    job(spark, data_dir("sf0.001"))
    assert "parseJson" not in ordered[0]._jdf.queryExecution().optimizedPlan().toString()
