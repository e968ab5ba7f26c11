"""Session settings the jobs rely on.

All times in the telemetry are UTC. Hour, day and minute buckets, console
timestamps and ISO texts are read and cut in the session time zone, so the
jobs pin it to UTC before they build a plan.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


#: What all jobs count on: UTC times, and of a key that a JSON object repeats, the last value. Python
#: workers get few megabytes at a time, for a row of long texts may need many times its size there.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Set ``JOB_SETTINGS`` in the session (idempotent)."""
    for name, value in JOB_SETTINGS.items():
        if spark.conf.get(name, None) != value:
            spark.conf.set(name, value)
    return spark


_LOCAL_CHECKPOINT_DIR: str | None = None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must
    be shared storage every executor can reach. Only when the setting is
    unset (local runs and tests) a fresh local folder is made and recorded; on a
    cluster a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    global _LOCAL_CHECKPOINT_DIR
    if _LOCAL_CHECKPOINT_DIR is None:
        # The setting is static once the session runs, so the local folder is
        # kept here and handed to the SparkContext for RDD checkpoints.
        _LOCAL_CHECKPOINT_DIR = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
        spark.sparkContext.setCheckpointDir(_LOCAL_CHECKPOINT_DIR)
    return _LOCAL_CHECKPOINT_DIR


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one job's output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, name)


def local_session(app_name: str = "fleetlens", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (for tests and demos)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
