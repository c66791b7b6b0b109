"""Retail event analytics on Spark.

Landed JSON messages become an append-only Bronze table, a parsed and
deduplicated Silver table and per-minute Gold counts. Silver feeds
exploratory profiles and a per-user feature table whose features come from
the first 80% of the observed period and whose target is the spend in the
rest. Five MLlib regressors are trained and compared on that table, and
their metrics, importances and residual diagnostics come back as DataFrames.

Subpackages:

* ``functions`` - column expressions (message fields, UTC time buckets,
  feature formulas, split hash, metric aggregates).
* ``operators`` - DataFrame-to-DataFrame transforms shared by batch and
  streaming code.
* ``sources`` - reading and writing tables, landing folders and run records.
* ``streaming`` - the Bronze, Silver and Gold streaming queries.
* ``ml`` - feature assembly, scaling, the five regressors and importances.
* ``plans`` - complete jobs over a folder of input tables, each
  ``job(spark, data_dir) -> DataFrame``; ``python -m emporium JOB DATA_DIR``
  runs one from a shell.

Jobs write their tables under the folder named by ``spark.checkpoint.dir``
(see ``emporium.workspace``), a new subfolder per run.
"""

__version__ = "0.1.0"
