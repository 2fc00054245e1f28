"""Session settings and shared scratch space.

Jobs never choose a machine-local folder on their own: intermediate tables
and outputs written by the registered jobs go below the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent (a
developer laptop or a test) is a private temporary folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Times carry no zone, so the session zone is
# pinned to UTC and timestamps round-trip unchanged; AQE re-plans joins and
# splits skewed partitions at runtime.  The JVM never compiles a method above
# 8000 bytes, and typing some twenty signals in one generated method exceeds
# that; above the limit Spark generates many small methods instead.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, from the session.

    Reads ``spark.checkpoint.dir``; if unset, creates a private temporary
    folder and registers it as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/fleetlake/{name}-{uuid.uuid4().hex}"
