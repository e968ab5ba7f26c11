"""Slow-request reports from profiler dumps.

Ranking is per app with ``row_number`` below ``k``; Spark plans this as a
window group limit, so each app's partition keeps only its top rows. The
fleet-wide report is an ordered limit (TakeOrderedAndProject): every task
keeps its own top k and only those reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unique_requests(profiles: DataFrame) -> DataFrame:
    """One row per request id, keeping its largest duration (a request may appear in several dumps)."""
    payload = F.struct(*[F.col(c) for c in profiles.columns if c != "request_id"])
    best = profiles.groupBy("request_id").agg(
        F.max_by(payload, F.struct(F.coalesce(F.col("duration"), F.lit(-(2**62))), F.col("dump_id"))).alias("p")
    )
    return best.select("request_id", "p.*")


def slowest_requests(profiles: DataFrame, k: int = 50, min_ms: int = 1000) -> DataFrame:
    """Top k requests of at least ``min_ms`` per app, ranked from 0, slowest first."""
    slow = unique_requests(profiles).filter(F.col("duration") >= min_ms)
    w = Window.partitionBy("app_id").orderBy(F.col("duration").desc(), F.col("request_id").asc())
    # Filtering on the bare row number lets Spark cut each app to k rows
    # before the shuffle (a partial window group limit).
    ranked = slow.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return ranked.withColumn("rank", (F.col("_rn") - 1).cast("int")).drop("_rn")


def slowest_requests_fleet(profiles: DataFrame, k: int = 50, min_ms: int = 1000) -> DataFrame:
    slow = unique_requests(profiles).filter(F.col("duration") >= min_ms)
    top = slow.orderBy(F.col("duration").desc(), F.col("request_id").asc()).limit(k)
    w = Window.orderBy(F.col("duration").desc(), F.col("request_id").asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("rank"), "request_id", "app_id", "action", "duration"
    )


def request_queries(ranked: DataFrame) -> DataFrame:
    """Ranked requests drilled down to their statements; no statements gives one NULL row."""
    return ranked.select(
        "app_id", "rank", "request_id", F.posexplode_outer("database_queries").alias("pos", "q")
    ).select(
        "app_id",
        "rank",
        "request_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("q.query").alias("query"),
        F.col("q.duration").alias("duration"),
    )
