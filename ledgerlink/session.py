"""Session settings the jobs rely on and the shared folder for stored tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs: UTC session clock (timestamps are
# zone-less UTC), ANSI arithmetic (overflow is an error, never a silent NULL),
# and adaptive execution for runtime broadcast, skew splitting and balanced
# writes. Partition overwrite mode is set per write, never session-wide.
# Tasks take 32 MB of files or shuffled rows: narrow rows grow about tenfold when
# they are sorted, and a task of the default size spills where memory is short.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.files.maxPartitionBytes": "32MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting names shared storage and is used as is. Only when
    it is unset (a local session, as in tests) is a fresh local folder made
    and registered as the checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="ledgerlink-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared folder for one job's stored tables."""
    return f"{shared_dir(spark)}/ledgerlink/{label}-{uuid.uuid4().hex[:12]}"
