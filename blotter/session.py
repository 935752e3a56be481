"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`. Only when that is
unset and Spark runs in local mode (a single machine, as in tests) does a job set one itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode."""
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc is not None:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir()
        return configured
    if sc is not None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
