"""Writers for the jobs' outputs.

Every writer is a single Spark write of an already planned DataFrame:
partition columns are computed in the plan, so one scan feeds every output
folder (one per route, destination or date) without re-reading the input.
Writes use overwrite mode with dynamic partition overwrite, so a rerun or a
retried job replaces exactly the partitions it produces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _write(df: DataFrame, fmt: str, dst: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(dst)


def write_samples(samples: DataFrame, dst: str) -> None:
    """The samples table (one row per point field) as Parquet, partitioned by UTC date."""
    _write(samples.withColumn("date", F.to_date("ts")), "parquet", dst, ["date"])


def write_quarantine(rejects: DataFrame, dst: str) -> None:
    """Rejected records (raw text and error code) as Parquet, partitioned by error code."""
    _write(rejects, "parquet", dst, ["error"])


def write_routes(routed: DataFrame, dst: str) -> None:
    """Routed metric points, one output folder per route."""
    _write(routed, "parquet", dst, ["route"])


def write_metric_tree(latest: DataFrame, dst: str) -> None:
    """Newest tree values as JSON records metricName, aggregatorType, value, one folder per instance."""
    records = latest.select(
        "app_id",
        "instance_index",
        F.col("path").alias("metricName"),
        F.col("aggregator").alias("aggregatorType"),
        F.coalesce(F.col("value").cast("string"), F.col("value_text")).alias("value"),
    )
    _write(records, "json", dst, ["app_id", "instance_index"])


def write_log_destinations(records: DataFrame, dst: str, destinations: Sequence[str]) -> None:
    """Every record to each enabled destination, partitioned by destination and UTC date.

    The destinations are exploded in the plan, so the records are read once
    for all of them.
    """
    tagged = records.withColumn("destination", F.explode(F.array(*[F.lit(d) for d in destinations]))).withColumn(
        "date", F.to_date("ts")
    )
    _write(tagged, "json", dst, ["destination", "date"])


def write_kept_lines(kept: DataFrame, dst: str) -> None:
    """The log records that passed the rate limit, partitioned by UTC date."""
    _write(kept.withColumn("date", F.to_date("ts")), "parquet", dst, ["date"])
