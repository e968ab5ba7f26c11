"""Incidents: runs of polls in which an instance is not well, with what it logged meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSTANCE = ["app_id", "instance_index"]


def incidents(statuses: DataFrame) -> DataFrame:
    """One row per longest run of polls with a status other than 0.

    ``statuses`` holds ``poll_id``, ``app_id``, ``instance_index``, ``ts``, ``status_code`` and ``failed_check``.

    Runs are found within each day first. Only the first and last run of a day can go on in
    another, so an instance's whole history comes together as two rows a day.
    """
    polls = statuses.withColumn("day", F.to_date("ts")).withColumn("failed", F.col("status_code") != 0)
    by_day = Window.partitionBy(*INSTANCE, "day").orderBy("ts", "poll_id")
    changed = (~F.col("failed").eqNullSafe(F.lag("failed").over(by_day))).cast("int")
    polls = polls.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_day))
    first = F.min(F.struct("ts", "poll_id", "failed_check"))
    runs = polls.groupBy(*INSTANCE, "day", "run").agg(
        first.alias("first"), F.first("failed").alias("failed"), F.count(F.lit(1)).alias("polls"), F.max("status_code").alias("worst")
    )
    in_day = Window.partitionBy(*INSTANCE, "day").orderBy("run")
    runs = runs.withColumn("next", F.lead("first.ts").over(in_day)).withColumn("at_edge", (F.col("run") == 1) | F.col("next").isNull())
    inner = runs.where("failed AND NOT at_edge").select(*INSTANCE, "first", F.col("next").alias("ended"), "polls", "worst")

    # Two failed runs of one day have a good one between them; those of two days have none.
    history = Window.partitionBy(*INSTANCE).orderBy("day", "run")
    goes_on = F.col("failed") & F.lag("failed").over(history) & (F.lag("day").over(history) != F.col("day"))
    edges = runs.where("at_edge").select(
        "*", F.coalesce("next", F.lead("first.ts").over(history)).alias("ended"), (~F.coalesce(goes_on, F.lit(False))).cast("int").alias("starts")
    )
    edges = edges.withColumn("incident", F.sum("starts").over(history)).where("failed")
    joined = edges.groupBy(*INSTANCE, "incident").agg(
        F.min("first").alias("first"), F.max_by("ended", F.struct("day", "run")).alias("ended"), F.sum("polls").alias("polls"), F.max("worst").alias("worst")
    )
    return inner.unionByName(joined.drop("incident")).select(
        F.col("first.poll_id").alias("first_poll_id"), *INSTANCE, F.col("first.ts").alias("started"), "ended", "polls", "worst",
        F.col("first.failed_check").alias("cause"),
    )


def with_log_counts(found: DataFrame, events: DataFrame) -> DataFrame:
    """Incidents with the sums of ``error_lines``, ``jvm_errors`` and ``jvm_ooms`` logged from their start until their end.

    ``events`` holds these columns with ``app_id``, ``instance_index`` and ``ts``; those without a time belong to no
    incident. Incidents meet the events of each hour that they touch. At most one incident of an
    instance has no end; it meets all later events of the instance.
    """
    counts = ["error_lines", "jvm_errors", "jvm_ooms"]
    sums = [F.sum(c).alias(c) for c in counts]
    events = events.where("ts IS NOT NULL").groupBy(*INSTANCE, "ts").agg(*sums).withColumn("hour", F.date_trunc("hour", "ts"))
    keys = found.select("first_poll_id", *INSTANCE, "started", "ended")
    hours = F.sequence(F.date_trunc("hour", "started"), F.date_trunc("hour", "ended"), F.expr("INTERVAL 1 HOUR"))
    closed = keys.where("ended IS NOT NULL").withColumn("hour", F.explode(hours)).join(events, [*INSTANCE, "hour"])
    open_ = keys.where("ended IS NULL").join(events, INSTANCE)
    meanwhile = closed.where("ts >= started AND ts < ended").select("first_poll_id", *counts).union(
        open_.where("ts >= started").select("first_poll_id", *counts)
    )
    totals = meanwhile.groupBy("first_poll_id").agg(*sums)
    return found.join(totals, "first_poll_id", "left").select(
        *found.columns, F.coalesce("error_lines", F.lit(0)).cast("long").alias("error_lines"),
        F.coalesce("jvm_errors", F.lit(0.0)).alias("jvm_errors"), F.coalesce("jvm_ooms", F.lit(0.0)).alias("jvm_ooms"),
    )
