"""What needs attention before it fails: resources that run out and telemetry that stops."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import activity_runs

GIB = 2**30
#: Transaction numbers that a database can hand out before it must stop.
TRANSACTIONS = 2**31
#: A daily rise below this is no rise.
LEAST_SLOPE = 0.000001
SAMPLE_COLUMNS = ["app_id", "instance_index", "resource", "ts", "poll_id", "share"]


def usage_samples(polls: DataFrame, resource: str, use: Column, limit: Column) -> DataFrame:
    """``use`` as a share of ``limit`` for each poll; polls without a use of 0 or more and a limit above 0 are left out."""
    rows = polls.select("*", use.cast("double").alias("_use"), limit.cast("double").alias("_limit")).where("_use >= 0 AND _limit > 0")
    return rows.withColumn("resource", F.lit(resource)).withColumn("share", F.col("_use") / F.col("_limit")).select(*SAMPLE_COLUMNS)


def database_field(entries: str, field: str, database: str) -> Column:
    """The greatest ``field`` among a poll's entries of one database."""
    return F.array_max(F.transform(F.filter(entries, lambda e: e["datname"] == database), lambda e: e[field]))


def capacity_forecast(samples: DataFrame) -> DataFrame:
    """When each resource is used up, by the least-squares line through all its samples.

    ``days_left`` counts from the newest sample. It is 0 where the line has reached the limit, and null where
    it never does or all samples have one time.
    """
    day = F.unix_micros("ts") / F.lit(86_400_000_000)
    fitted = samples.withColumn("day", day).groupBy("app_id", "instance_index", "resource").agg(
        F.count(F.lit(1)).alias("samples"), F.max_by("share", F.struct("ts", "poll_id")).alias("latest"),
        F.regr_slope("share", "day").alias("slope"), F.avg("share").alias("_share"), F.avg("day").alias("_day"), F.max("day").alias("_end"),
        F.min("day").alias("_start"),
    )
    slope = F.when(F.col("_end") > F.col("_start"), F.when(F.abs("slope") < LEAST_SLOPE, F.lit(0.0)).otherwise(F.col("slope")))
    fitted = fitted.withColumn("slope", slope).withColumn("_now", F.col("_share") + F.col("slope") * (F.col("_end") - F.col("_day")))
    left = F.when(F.col("_now") >= 1, F.lit(0.0)).when(F.col("slope") > 0, (1 - F.col("_now")) / F.col("slope"))
    return fitted.select("app_id", "instance_index", "resource", "samples", "latest", "slope", left.alias("days_left"))


def telemetry_gaps(heard: DataFrame, expected: DataFrame, sources: list[str], silence: datetime.timedelta) -> DataFrame:
    """Times of more than ``silence`` in which a source heard nothing from an instance.

    ``heard`` holds ``source``, ``app_id``, ``instance_index`` and ``ts``; ``expected`` the instances that every source should hear from,
    besides those that any source did hear from. ``last_before`` is null for an instance
    that the source never heard from, and ``first_after`` while the silence goes on. Only the latest
    time of each source is sent to all executors.
    """
    instance = ["app_id", "instance_index"]
    runs = activity_runs(heard, [*instance, "source"], silence)
    latest = runs.groupBy("source").agg(F.max("last").alias("latest"))
    following = F.lead("first").over(Window.partitionBy(*instance, "source").orderBy("first"))
    ends = runs.withColumn("first_after", following).join(F.broadcast(latest), "source")
    fell_silent = ends.where(F.col("first_after").isNotNull() | (F.col("latest") - F.lit(silence) > F.col("last")))
    every = expected.select(*instance).union(runs.select(*instance)).distinct()
    every = every.withColumn("source", F.explode(F.array(*[F.lit(s) for s in sources])))
    never = every.join(runs.select(*instance, "source").distinct(), [*instance, "source"], "left_anti")
    no_time = F.lit(None).cast("timestamp")
    return fell_silent.select(*instance, "source", F.col("last").alias("last_before"), "first_after").union(
        never.select(*instance, "source", no_time, no_time)
    )
