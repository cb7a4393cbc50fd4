"""Session-level helpers: where jobs keep intermediate and output data.

Jobs that write stores, reports or checkpoints need a folder every executor can reach. On a cluster that is the
shared folder named by ``spark.checkpoint.dir``; it is read from the session and never replaced. Only a local
session with no such setting gets a private scratch folder, so that tests and single-machine runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Uses the session's checkpoint folder. When none is configured and the session is local, a scratch folder is
    created and registered as the checkpoint folder; a cluster session without one is an error, because a
    machine-local folder would not be visible to the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before running tessera jobs"
        )
    scratch = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-reused path under the work root for one run of one job; writers create it."""
    root = work_root(spark)
    return f"{root}/runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has somewhere to write."""
    work_root(spark)
