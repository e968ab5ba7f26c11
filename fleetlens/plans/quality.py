"""Ingest quality: how many raw records each reader rejected, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources import logs as LS
from fleetlens.sources import metrics as MS
from fleetlens.sources.statsd import parse_statsd
from fleetlens.sources.tables import read_table


def rejected_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per rejected raw record: app_id, source, error, received_at.

    Each reader already reads a repeated batch, offset or line once, so a
    record landed twice is counted once.
    """
    metric = MS.rejected_records(MS.parse_envelopes(read_table(spark, base_dir, "metric_batches"))).select(
        "app_id", F.lit("metric_batches").alias("source"), "error", "received_at"
    )
    statsd = (
        parse_statsd(read_table(spark, base_dir, "statsd_lines"))
        .filter(F.col("error").isNotNull())
        .select("app_id", F.lit("statsd_lines").alias("source"), "error", F.col("ts").alias("received_at"))
    )
    lines = read_table(spark, base_dir, "log_lines")
    logs = (
        LS.parse_log_lines(lines)
        .filter(F.col("error").isNotNull())
        .select("app_id", F.lit("log_lines").alias("source"), "error", "received_at")
    )
    snapshots = (
        LS.extract_snapshots(lines)
        .filter(F.col("error").isNotNull())
        .select("app_id", F.lit("snapshots").alias("source"), "error", "received_at")
    )
    return metric.unionByName(statsd).unionByName(logs).unionByName(snapshots)


def ingest_error_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records per app, source and error code, with the first time one was seen."""
    return rejected_records(spark, base_dir).groupBy("app_id", "source", "error").agg(
        F.count("*").alias("records"), F.min("received_at").alias("first_seen")
    )
