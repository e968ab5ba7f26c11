"""Access to the landed tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetlens.session import use_job_settings

TABLES = (
    "apps",
    "access_rules",
    "access_log",
    "log_lines",
    "metric_batches",
    "statsd_lines",
    "admin_responses",
    "smaps_dumps",
    "profile_dumps",
    "db_polls",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    use_job_settings(spark)
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
