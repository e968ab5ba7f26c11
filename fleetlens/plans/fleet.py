"""Fleet-wide jobs for those who plan its capacity: users, sessions, forecasts and silent instances."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import outlook, usage
from fleetlens.operators.database import connection_usage
from fleetlens.plans.metrics import routed_samples
from fleetlens.session import scratch_path
from fleetlens.sources.admin import merge_admin_stats
from fleetlens.sources.tables import read_table


def active_users(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Daily and weekly users per app. The daily summaries are kept in ``table``, which later runs may add to."""
    target = table or scratch_path(spark, f"daily-users-{uuid.uuid4().hex}")
    logins = routed_samples(spark, base_dir).where("route = 'logins'").select("app_id", "ts", F.col("tags")["user"].alias("user"))
    usage.store_daily_users(logins, target)
    return usage.active_users(spark, target)


def concurrent_sessions(spark: SparkSession, base_dir: str, idle: datetime.timedelta = datetime.timedelta(minutes=30)) -> DataFrame:
    """Sessions that each app begins and holds open at the same time, hour by hour."""
    return usage.concurrent_sessions(usage.client_sessions(read_table(spark, base_dir, "access_log"), idle))


def capacity_forecast(spark: SparkSession, base_dir: str, database: str = "app_db") -> DataFrame:
    """When instances run out of heap, and databases out of connections, disk or transaction numbers."""
    polls = read_table(spark, base_dir, "db_polls").withColumn("instance_index", F.lit(None).cast("int"))
    heap = outlook.usage_samples(merge_admin_stats(read_table(spark, base_dir, "admin_responses")), "heap", F.col("used_heap"), F.col("max_heap"))
    connections = connection_usage(polls).withColumn("instance_index", F.lit(None).cast("int")).where("max_connections > 0")
    return outlook.capacity_forecast(
        heap.union(outlook.usage_samples(connections, "connections", F.col("percent_usage_connections"), F.lit(1)))
        .union(outlook.usage_samples(
            polls, "disk", outlook.database_field("db_stats", "database_size", database),
            outlook.database_field("databases", "disk_quota", database) * F.lit(outlook.GIB),
        ))
        .union(outlook.usage_samples(
            polls, "transactions", outlook.database_field("databases", "xid_age", database), F.lit(outlook.TRANSACTIONS)
        ))
    )


def telemetry_gaps(spark: SparkSession, base_dir: str, silence: datetime.timedelta = datetime.timedelta(hours=24)) -> DataFrame:
    """Instances that never reported or fell silent, for logs, metrics, StatsD lines and status polls."""
    received = {"logs": "log_lines", "metrics": "metric_batches", "statsd": "statsd_lines"}
    heard = read_table(spark, base_dir, "admin_responses").where("result = 0").select(F.lit("polls").alias("source"), "app_id", "instance_index", "ts")
    for source, table in received.items():
        heard = heard.union(read_table(spark, base_dir, table).select(F.lit(source), "app_id", "instance_index", "received_at"))
    apps = read_table(spark, base_dir, "apps").where("instance_count > 0")
    expected = apps.select("app_id", F.explode(F.sequence(F.lit(0), F.col("instance_count") - 1)).alias("instance_index"))
    return outlook.telemetry_gaps(heard, expected, [*received, "polls"], silence)
