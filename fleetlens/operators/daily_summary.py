"""A stored daily summary of metric values that is kept up to date by each day's arrivals.

The table is partitioned by the day of the points, the day they arrived and the run that
wrote them. A run adds files for the days that its points belong to and touches no others.
It counts only once its name stands in the list of finished runs, so an interrupted run
changes nothing, and of several runs for one day of arrival only the last finished one is
read. Nothing is ever deleted or rewritten in place.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["app_id", "name", "field", "day"]
_RUN = "arrived date, run long"
_ORDER = "struct<ts:timestamp,received:bigint,batch:bigint,pos:int>"
_PARTS = f"app_id string, name string, field string, points long, total double, lowest double, highest double, latest double, latest_at {_ORDER}"


def summarize(samples: DataFrame) -> DataFrame:
    """Points, total, lowest, highest and latest value per app, name, field and day of ``ts``.

    ``latest_at`` orders values across summaries: the greatest time, then the earliest arrival.
    """
    at = F.struct(
        F.col("ts"), (-F.unix_micros("received_at")).alias("received"), (-F.col("batch_id")).alias("batch"), (-F.col("pos")).alias("pos")
    )
    values = samples.where("value IS NOT NULL").select("app_id", "name", "field", F.to_date("ts").alias("day"), "value", at.alias("at"))
    return values.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("points"), F.sum("value").alias("total"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.max_by("value", "at").alias("latest"), F.max("at").alias("latest_at"),
    )


def merge_arrivals(samples: DataFrame, table: str, arrived: str) -> None:
    """Merge the samples that arrived on one day into the summary stored at ``table``.

    A run for the same day replaces the one before it.
    """
    spark = samples.sparkSession
    run = time.time_ns()
    parts = summarize(samples).withColumn("arrived", F.lit(arrived).cast("date")).withColumn("run", F.lit(run))
    parts.write.mode("append").partitionBy("day", "arrived", "run").parquet(os.path.join(table, "parts"))
    finished = spark.createDataFrame([(arrived, run)], "arrived string, run long").select(F.col("arrived").cast("date"), "run")
    finished.coalesce(1).write.mode("append").parquet(os.path.join(table, "runs"))


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The stored summary: one row per app, name, field and day."""
    runs = spark.read.schema(_RUN).parquet(os.path.join(table, "runs"))
    # One row for each day of arrival.
    last = runs.groupBy("arrived").agg(F.max("run").alias("run"))
    parts = spark.read.schema(f"{_PARTS}, day date, {_RUN}").parquet(os.path.join(table, "parts"))
    return parts.join(F.broadcast(last), ["arrived", "run"]).groupBy(*KEYS).agg(
        F.sum("points").alias("points"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.max_by("latest", "latest_at").alias("latest"),
    )
