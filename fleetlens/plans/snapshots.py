"""Stats-document jobs: series, assembled documents, validation and delivery."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import database as D
from fleetlens.operators import jvm as V
from fleetlens.operators import memory as MEM
from fleetlens.operators import snapshots as SN
from fleetlens.plans import jvm as jvm_jobs
from fleetlens.session import scratch_path
from fleetlens.sources import admin as A
from fleetlens.sources import smaps as SM
from fleetlens.sources.logs import extract_snapshots
from fleetlens.sources.tables import read_table


def snapshot_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight series families per poll in long form (poll, family, series, value)."""
    stats = A.merge_admin_stats(read_table(spark, base_dir, "admin_responses"), keep_documents=True)
    return SN.snapshot_series(stats, jvm_jobs.process_memory(spark, base_dir), V.request_series_name)


def _database_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog poll: app_id, ts and the database and storage sections."""
    polls = read_table(spark, base_dir, "db_polls")
    apps = read_table(spark, base_dir, "apps")
    conn = D.connection_usage(polls).select("poll_id", "max_connections", "percent_usage_connections")
    count = D.database_count(polls).select("poll_id", F.col("count").alias("database_count"))
    idx = D.index_size(polls).select("poll_id", "index_size")
    files = D.file_storage_stats(polls, apps).select("poll_id", "file_count", "file_size")
    sizes = polls.select(
        "poll_id",
        "app_id",
        "ts",
        F.aggregate(
            F.transform("db_stats", lambda d: F.coalesce(d.getField("database_size").cast("bigint"), F.lit(0).cast("bigint"))),
            F.lit(0).cast("bigint"),
            lambda a, v: a + v,
        ).alias("tables_size"),
    )
    joined = sizes.join(conn, "poll_id").join(count, "poll_id").join(idx, "poll_id").join(files, "poll_id")
    return joined.select(
        "app_id",
        "ts",
        F.struct(
            F.struct(
                F.nullif(F.col("tables_size"), F.lit(0)).alias("tables_size"),
                F.nullif(F.col("index_size"), F.lit(0)).alias("indexes_size"),
                "max_connections",
                "percent_usage_connections",
                "database_count",
            ).alias("database"),
            F.struct("file_count", "file_size").alias("storage"),
        ).alias("database"),
    )


def assemble_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stats document per instance poll, stamped with version, time and instance.

    Every section of a poll comes from one aggregate of its answers
    (``poll_bodies``), so the answers are scanned and shuffled once; the
    sections then join on poll_id, which that aggregate already partitions.
    """
    apps = read_table(spark, base_dir, "apps")
    bodies = A.poll_bodies(read_table(spark, base_dir, "admin_responses"))
    answered = F.coalesce("_rt", "_sv", "_crit").isNotNull() | F.coalesce(F.col("_hc.result") == 0, F.lit(False))
    polls = bodies.select("poll_id", "app_id", "instance_index", "ts", answered.alias("answered"))
    sections = V.select_sections(polls, apps)
    stats = A.merged_stats(A.documents_of(bodies), keep_documents=True)
    health = V.score_health(A.answers_of(bodies, "_hc"))
    critical = V.critical_log_summary(A.answers_of(bodies, "_crit"))
    pools = V.standardize_memory_pools(V.infer_java_major(stats.filter(F.col("has_server")), apps))
    dumps = SM.with_mappings(read_table(spark, base_dir, "smaps_dumps"))
    memory = MEM.process_memory(pools.filter(F.col("error").isNull()), MEM.rss_by_category(dumps))
    logged = extract_snapshots(read_table(spark, base_dir, "log_lines")).where("error IS NULL")
    counts = [F.coalesce(F.col(f"jvm_{c}"), F.lit(0.0)).alias(c) for c in ("errors", "ooms")]
    failures = SN.failures_by_poll(polls, logged.select("app_id", "instance_index", "ts", *counts))
    return SN.assemble_documents(
        polls, sections, stats, health, critical, memory, _database_sections(spark, base_dir), apps, failures
    )


# Health of a document whose poll failed validation.
INVALID_HEALTH = 4


def instance_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated documents: a poll with negative memory gets a health-only document and an error."""
    docs = assemble_snapshots(spark, base_dir)
    checks = jvm_jobs.validate_memory_snapshots(spark, base_dir).select("poll_id", "valid", F.col("error").alias("_err"))
    joined = docs.join(checks, "poll_id", "left")
    valid = F.coalesce(F.col("valid"), F.lit(True))
    replacement = F.to_json(
        F.struct(
            F.col("runtime_version"),
            F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
            F.col("instance_index"),
            F.struct(F.lit(INVALID_HEALTH).alias("health"), F.col("_err").alias("diagnosis")).alias("health"),
        )
    )
    return joined.select(
        "poll_id",
        "app_id",
        "instance_index",
        "ts",
        "runtime_version",
        valid.alias("valid"),
        F.col("_err").alias("error"),
        F.when(valid, F.col("document")).otherwise(replacement).alias("document"),
    )


def check_documents(batch: pd.DataFrame) -> pd.Series:
    """The status of each document for a collector that takes JSON objects: 200, else 400."""

    def status(document: str | None) -> int:
        try:
            return 200 if isinstance(json.loads(document), dict) else 400
        except (TypeError, ValueError):
            return 400

    return batch["document"].map(status)


def deliver_with_fallback(
    spark: SparkSession, base_dir: str, dst: str | None = None, send: Callable[[pd.DataFrame], pd.Series] | None = None,
) -> DataFrame:
    """Deliver every instance snapshot by ``send``; the outcomes, with the failed documents, are stored in ``dst``.

    Without ``send``, ``dst`` is itself the collector and also keeps the documents that it takes.
    """
    target = dst or scratch_path(spark, f"deliveries-{uuid.uuid4().hex}")
    documents = instance_snapshots(spark, base_dir)
    return SN.stored_deliveries(SN.deliver_with_fallback(documents, send or check_documents, keep_delivered=send is None), target)
