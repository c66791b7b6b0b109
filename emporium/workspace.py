"""Where jobs write their tables, checkpoints and exported files.

Output goes under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a real cluster), in a new subfolder per run, so runs
never overwrite each other. Only when that setting is absent and Spark runs
in local mode is a fresh local folder created and registered as the
checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; on a cluster it must name a shared folder for job output"
        )
    root = tempfile.mkdtemp(prefix="emporium-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run's ``name`` output."""
    return os.path.join(work_root(spark), "emporium", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder under the work root that is removed, with all it holds, when the block ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    store.mkdirs(folder)
    try:
        yield str(folder)
    finally:
        store.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and continue from it.

    Used before multi-pass work (the time split, model training) so that
    every pass, and any recovery from a lost executor, starts from stored
    rows instead of recomputing the whole lineage. Parquet keeps later
    passes columnar: a pass that needs one column reads one column.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
