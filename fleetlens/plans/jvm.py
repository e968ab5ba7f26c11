"""Jobs over the admin interface answers (``admin_responses``) and ``apps``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import jvm as V
from fleetlens.operators.exceptions import ERROR_LEVELS
from fleetlens.operators.incidents import incidents, with_log_counts
from fleetlens.operators import memory as MEM
from fleetlens.sources import smaps as SM
from fleetlens.sources import admin as A
from fleetlens.sources.logs import extract_snapshots, parse_log_lines
from fleetlens.sources.tables import read_table


def _responses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "admin_responses")


def _stats(spark: SparkSession, base_dir: str, keep_documents: bool = False) -> DataFrame:
    return A.merge_admin_stats(_responses(spark, base_dir), keep_documents=keep_documents)


def merge_admin_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stats(spark, base_dir).select(*A.MERGED_COLUMNS)


def server_stats_with_java(spark: SparkSession, base_dir: str) -> DataFrame:
    stats = _stats(spark, base_dir, keep_documents=True).filter(F.col("has_server"))
    return V.infer_java_major(stats, read_table(spark, base_dir, "apps"))


def infer_java_major(spark: SparkSession, base_dir: str) -> DataFrame:
    return server_stats_with_java(spark, base_dir).select("poll_id", "java_major")


def standardized_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.standardize_memory_pools(server_stats_with_java(spark, base_dir))


def standardize_memory_pools(spark: SparkSession, base_dir: str) -> DataFrame:
    return standardized_pools(spark, base_dir).select(
        "poll_id", "java_major", *V.POOL_OUTPUTS, "error"
    )


def validated_server_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    server = A.with_documents(_responses(spark, base_dir)).filter(
        (F.col("action") == A.SERVER) & (F.col("result") == 0)
    )
    return V.validate_memory(server)


def validate_memory_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated_server_answers(spark, base_dir).select(
        "poll_id", "app_id", "instance_index", "ts", "valid", "error"
    )


def memory_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected polls with the raw document, for the quarantine sink."""
    return validated_server_answers(spark, base_dir).filter(~F.col("valid")).select(
        "poll_id", "app_id", "instance_index", "ts", "error", F.col("body").alias("raw")
    )


def _poll_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return _responses(spark, base_dir).groupBy("poll_id").agg(
        F.first("app_id").alias("app_id"), F.first("instance_index").alias("instance_index"), F.min("ts").alias("ts")
    )


def select_snapshot_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.select_sections(_poll_keys(spark, base_dir), read_table(spark, base_dir, "apps"))


def scored_health(spark: SparkSession, base_dir: str) -> DataFrame:
    checks = A.with_documents(_responses(spark, base_dir)).filter(F.col("action") == A.HEALTH)
    return V.score_health(checks)


def score_health(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored_health(spark, base_dir).select("poll_id", "app_id", "instance_index", "ts", "health", "diagnosis")


def health_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.health_daily_summary(scored_health(spark, base_dir))


def critical_log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    answers = A.with_documents(_responses(spark, base_dir)).filter(
        (F.col("action") == A.CRITICAL_LOGS) & (F.col("result") == 0)
    )
    return V.critical_log_summary(answers)


def instance_probes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per instance poll: its probe of process and ping, and its health and critical-log answers.

    Polls with answers but no probe have ``probed`` false. A poll that landed
    several probes keeps the latest.
    """
    resp = A.with_documents(_responses(spark, base_dir))
    ok = F.col("result") == 0
    health_state = F.when((F.col("action") == A.HEALTH) & ok, F.try_variant_get(F.col("feedback"), "$.health", "string"))
    errors = F.try_variant_get(F.col("feedback"), "$.errors", "array<variant>")
    answers = resp.groupBy("poll_id").agg(
        F.min(F.struct("app_id", "instance_index", "ts")).alias("answered"),
        F.max(F.when(F.col("action") == A.HEALTH, F.col("result"))).alias("health_result"),
        F.max(F.when(F.col("action") == A.HEALTH, F.col("cause"))).alias("health_cause"),
        F.max(health_state).alias("health"),
        F.max(F.when((F.col("action") == A.CRITICAL_LOGS) & ok, F.size(errors))).alias("critical_count"),
    )
    columns = ["app_id", "instance_index", "ts", "pid", "pid_alive", "ping", F.lower("runtime_status").alias("state")]
    probes = read_table(spark, base_dir, "instance_probes").groupBy("poll_id").agg(
        F.max_by(F.struct(*columns), F.struct("ts", "pid", "pid_alive", "ping", "runtime_status")).alias("probe")
    )
    both = answers.join(probes, "poll_id", "full")
    return both.select(
        "poll_id",
        *[F.coalesce(f"probe.{c}", f"answered.{c}").alias(c) for c in ("app_id", "instance_index", "ts")],
        F.col("probe").isNotNull().alias("probed"),
        *[F.col(f"probe.{c}").alias(c) for c in ("pid", "pid_alive", "ping", "state")],
        "health_result", "health_cause", "health", "critical_count",
    )


def instance_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet status table per instance poll (OK, WARNING, CRITICAL, UNKNOWN)."""
    return V.instance_status(instance_probes(spark, base_dir)).select(
        "poll_id", "app_id", "instance_index", "ts", "status_code", "status"
    )


def instance_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of every instance, from first failed status check to recovery, with the failures logged meanwhile."""
    lines = read_table(spark, base_dir, "log_lines")
    errors = parse_log_lines(lines, dedupe=False).where(F.col("level").isin(*ERROR_LEVELS))
    errors = errors.select("offset", "app_id", "instance_index", "ts").dropDuplicates(["offset"])
    snapshots = extract_snapshots(lines).where("error IS NULL")
    events = errors.select("app_id", "instance_index", "ts", F.lit(1).alias("error_lines"), F.lit(0.0).alias("jvm_errors"), F.lit(0.0).alias("jvm_ooms")).union(
        snapshots.select(
            "app_id", "instance_index", "ts", F.lit(0), F.coalesce("jvm_errors", F.lit(0.0)), F.coalesce("jvm_ooms", F.lit(0.0))
        )
    )
    return with_log_counts(incidents(V.instance_status(instance_probes(spark, base_dir))), events)


def _counter_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.counter_samples(_stats(spark, base_dir))


def counter_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.counter_rates(_counter_samples(spark, base_dir))


def counter_increase(spark: SparkSession, base_dir: str, window: str = "1 hour") -> DataFrame:
    return V.counter_increase(_counter_samples(spark, base_dir), window)


def request_series(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = counter_rates(spark, base_dir).filter(F.col("family") == "requests")
    return rates.select(
        "poll_id",
        F.col("key").alias("handler"),
        "app_id",
        "instance_index",
        "ts",
        V.request_series_name(F.col("key")).alias("series"),
        "value",
        "rate",
    )


def last_good_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.last_good_snapshot(_responses(spark, base_dir))


def heap_pressure_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return V.heap_pressure_top(_stats(spark, base_dir), k)


# ---------------------------------------------------------------------------
# Memory maps
# ---------------------------------------------------------------------------


def _dumps(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.with_mappings(read_table(spark, base_dir, "smaps_dumps"))


def parse_smaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.parse_smaps(read_table(spark, base_dir, "smaps_dumps"))


def classify_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    return MEM.classify_mappings(_dumps(spark, base_dir))


def rss_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return MEM.rss_by_category(_dumps(spark, base_dir))


def process_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    polls = standardized_pools(spark, base_dir).filter(F.col("error").isNull())
    return MEM.process_memory(polls, MEM.rss_by_category(_dumps(spark, base_dir)))


# Reference SQL (DuckDB) used by the tests.

SCORE_HEALTH_SQL = """
SELECT poll_id, app_id, instance_index, ts,
       CASE WHEN result = 0 THEN
              CASE json_extract_string(body, '$.feedback.health')
                WHEN 'healthy' THEN 10 WHEN 'unknown' THEN 7 WHEN 'sick' THEN 4 ELSE 0 END
            WHEN result = -5 THEN 7
            WHEN result = 3
             AND json_extract_string(body, '$.cause') = 'java.lang.IllegalArgumentException: Action should not be null'
            THEN 7
            ELSE 0 END AS health,
       CASE WHEN result = 0 THEN json_extract_string(body, '$.feedback.diagnosis') END AS diagnosis
FROM admin_responses
WHERE action = 'check_health'
"""
