"""Run one job from the command line.

    python -m emporium JOB DATA_DIR [--rows N] [--output PATH]

JOB is the name of a job function in ``emporium.plans`` (for example
``build_feature_table``, ``eda_profile_job``, ``train_compare_job`` or
``medallion_restart``); DATA_DIR is the folder holding the input tables.
The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["ingest", "features", "profiling", "tracking", "models", "streams", "reports"]


def find_job(name: str):
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"emporium.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r} in emporium.plans")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m emporium", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no output path is given")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName(f"emporium-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
