"""The whole pipeline in one run, from retail invoice lines to report tables.

Lines are read with the declared schema and published as messages to a
landing folder in invoice-time order. Bronze, Silver and Gold streams
catch up after each publish. Silver then feeds the profiles and the
feature table; the five models are trained, compared and recorded, and
their diagnostics written. Every output is a table under one run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import envelope, features
from emporium.operators.frames import row_counts
from emporium.plans.models import train_and_record, write_diagnostics
from emporium.plans.profiling import write_profiles
from emporium.sources import landing, layers, tables
from emporium.streaming.medallion import MedallionPaths, read_layer_table, run_medallion
from emporium.workspace import run_folder

PUBLISH_SLICES = 4


def end_to_end_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage over the retail lines; return each written table and its row count."""
    root = run_folder(spark, "reports")
    lines = tables.retail_lines(spark, data_dir)
    messages = envelope.landing_records(envelope.encode_envelope(lines), user="customer_id", sent_at="invoice_ts")
    paths = MedallionPaths(root)
    landing_dir = paths.table("landing")
    for _ in landing.replay_by_arrival(messages, landing_dir, PUBLISH_SLICES):
        run_medallion(spark, landing_dir, paths)

    silver = read_layer_table(spark, paths, "silver")
    outputs = {f"profile/{name}": path for name, path in write_profiles(silver, f"{root}/profiles").items()}

    features_path = f"{root}/feature_table"
    layers.save_features(features.build_feature_table(silver), features_path)
    comparison, fitted, predictions = train_and_record(spark, features_path, f"{root}/training")
    outputs["runs"] = f"{root}/training/runs"
    diag = write_diagnostics(spark, predictions, fitted, f"{root}/diagnostics")
    outputs.update({f"diagnostics/{name}": path for name, path in diag.items()})

    written = {layer: read_layer_table(spark, paths, layer) for layer in ("bronze", "silver", "gold")}
    written.update({name: tables.read_layer(spark, path) for name, path in outputs.items()})
    written["feature_table"] = layers.load_features(spark, features_path)
    written["results_csv"] = comparison
    return row_counts(written)
