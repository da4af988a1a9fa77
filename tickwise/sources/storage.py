"""Where jobs write their tables, checkpoints and lineage cuts.

Output goes under the shared folder the cluster names in the session's
checkpoint directory (``spark.checkpoint.dir``), so every executor sees it
and it survives executor loss.  A local-mode session without one gets a
fresh private folder; a cluster session without one is an error, because a
machine-local folder would not be visible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwise-"))
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the checkpoint root (not created here)."""
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark).rstrip('/')}/tickwise/{job}/{run}"


def cut_lineage(df):
    """Materialize a small intermediate result once, in the shared checkpoint folder.

    Jobs that read one derived table several times (for example the regression
    pairs behind a full report) use this so the bars are processed once.  It is
    a reliable checkpoint, so a lost executor does not force recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
