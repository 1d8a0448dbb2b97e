"""Where jobs keep the tables they write: under the cluster's checkpoint folder.

Jobs that publish a table, keep streaming progress or cut a long lineage write
below ``spark.checkpoint.dir``, the shared folder a cluster names for exactly
that.  The setting is read from the session.  Only a local session without one
gets a fresh temporary folder; a cluster session without one is an error, since
a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ABFS, ...) so that written tables outlive executors"
            )
        key = id(sc)
        if key not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="planwatch-")
        root = _LOCAL_FALLBACK[key]
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """A stable location for a named table that a job replaces on each run."""
    return f"{checkpoint_root(spark)}/planwatch/tables/{name}"


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh location that no earlier run used."""
    return f"{checkpoint_root(spark)}/planwatch/runs/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the checkpoint folder and returns it with a short lineage.

    Used where a small intermediate result feeds several branches of one
    report: the branches then read the stored rows instead of recomputing
    them, and a lost executor re-reads them rather than replaying the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a fresh Parquet table and reads it back, so that later joins are planned from its real size."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
