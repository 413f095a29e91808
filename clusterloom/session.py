"""Session helpers: a local session for development and the shared work folder.

Every job that cuts lineage (``DataFrame.checkpoint``) or writes intermediate
tables uses the folder named by ``spark.checkpoint.dir``.  On a cluster that
setting must point at shared storage; it is read from the session and never
overridden.  Only a local session without the setting gets a private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "clusterloom") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder.  When none is set and the master is
    local, a private temporary folder is created and registered; on a cluster a
    missing setting is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clusterloom jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clusterloom-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, unique to this call."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the shared work folder.

    Losing an executor afterwards recomputes from the checkpoint files rather
    than from the whole plan, and the plan of later passes stays small.  The
    input is persisted while the checkpoint is written, so the plan runs once
    rather than once for the count and again for the files.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark removes the files
    once the result is no longer referred to.
    """
    from pyspark import StorageLevel

    work_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the service's tables, stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
