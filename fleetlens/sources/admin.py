"""Reader for answers of the runtime admin interface.

Each poll sends several actions (runtime_statistics, server_statistics,
check_health, get_critical_log_messages). A successful answer (result 0)
carries its document under ``feedback``; a failed one has ``message`` and
``cause``. Bodies are parsed once into VARIANT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions.maps import last_wins_map

RUNTIME = "runtime_statistics"
SERVER = "server_statistics"
HEALTH = "check_health"
CRITICAL_LOGS = "get_critical_log_messages"


def with_documents(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``feedback`` and failure ``cause``."""
    doc = F.try_parse_json(F.col("body"))
    return responses.withColumn("doc", doc).select(
        "*",
        F.try_variant_get(F.col("doc"), "$.feedback", "variant").alias("feedback"),
        F.try_variant_get(F.col("doc"), "$.cause", "string").alias("cause"),
    )


def _pick(primary: Column, secondary: Column, key: str) -> Column:
    """Top-level ``key`` of the merged document: a key present in ``primary`` wins."""
    return F.coalesce(
        F.try_variant_get(primary, f"$.{key}", "variant"),
        F.try_variant_get(secondary, f"$.{key}", "variant"),
    )


def counter_map(v: Column) -> Column:
    """A counter map given as an object, or as a list of {name, value}."""
    as_map = F.try_variant_get(v, "$", "map<string,bigint>")
    as_list = F.try_variant_get(v, "$", "array<struct<name:string,value:bigint>>")
    entries = F.transform(as_list, lambda e: F.struct(e.getField("name").alias("key"), e.getField("value").alias("value")))
    return F.when(as_map.isNotNull(), as_map).when(as_list.isNotNull(), last_wins_map(entries, "bigint"))


def poll_bodies(responses: DataFrame) -> DataFrame:
    """One row per poll with the answer body of each action, from one aggregate.

    Output: poll_id, app_id, instance_index, ts (the earliest answer),
    _doc_ts (the earliest successful runtime or server answer), _rt and _sv
    (those answers' bodies), _hc (the health check's result and body) and
    _crit (the successful critical-log body). Jobs that
    need several of these read one scan and one shuffle keyed by poll_id (a
    high-cardinality key, so no task gets more than its share).
    """
    ok = F.col("result") == 0
    return responses.groupBy("poll_id").agg(
        F.first("app_id").alias("app_id"),
        F.first("instance_index").alias("instance_index"),
        F.min("ts").alias("ts"),
        F.min(F.when(F.col("action").isin(RUNTIME, SERVER) & ok, F.col("ts"))).alias("_doc_ts"),
        F.max(F.when((F.col("action") == RUNTIME) & ok, F.col("body"))).alias("_rt"),
        F.max(F.when((F.col("action") == SERVER) & ok, F.col("body"))).alias("_sv"),
        F.max(F.when(F.col("action") == HEALTH, F.struct("result", "body"))).alias("_hc"),
        F.max(F.when((F.col("action") == CRITICAL_LOGS) & ok, F.col("body"))).alias("_crit"),
    )


def documents_of(bodies: DataFrame) -> DataFrame:
    """Polls with a successful runtime or server answer, their documents parsed."""
    return bodies.filter(F.col("_rt").isNotNull() | F.col("_sv").isNotNull()).select(
        "poll_id",
        "app_id",
        "instance_index",
        F.col("_doc_ts").alias("ts"),
        F.col("_rt").isNotNull().alias("has_runtime"),
        F.col("_sv").isNotNull().alias("has_server"),
        F.try_variant_get(F.try_parse_json("_rt"), "$.feedback", "variant").alias("runtime_fb"),
        F.try_variant_get(F.try_parse_json("_sv"), "$.feedback", "variant").alias("server_fb"),
    )


def answers_of(bodies: DataFrame, column: str) -> DataFrame:
    """The answers kept in ``column`` of ``poll_bodies`` as rows with result, body, feedback and cause."""
    c = F.col(column)
    body = c.getField("body") if column == "_hc" else c
    result = c.getField("result") if column == "_hc" else F.lit(0)
    return with_documents(
        bodies.filter(c.isNotNull()).select("poll_id", "app_id", "instance_index", "ts", result.alias("result"), body.alias("body"))
    )


def poll_documents(responses: DataFrame) -> DataFrame:
    """One row per poll with a successful runtime or server answer.

    Output: poll_id, app_id, instance_index, ts, has_runtime, has_server,
    runtime_fb, server_fb (VARIANT documents). Only the successful runtime
    and server answers are read; the filter reaches the Parquet scan.
    """
    ok = responses.filter(F.col("action").isin(RUNTIME, SERVER) & (F.col("result") == 0))
    return documents_of(poll_bodies(ok))


def merge_admin_stats(responses: DataFrame, keep_documents: bool = False) -> DataFrame:
    """One stats row per poll: the runtime and server documents merged, server keys winning."""
    return merged_stats(poll_documents(responses), keep_documents)


def merged_stats(polls: DataFrame, keep_documents: bool = False) -> DataFrame:
    """Stats columns of polls with parsed documents (``documents_of``)."""
    sv, rt = F.col("server_fb"), F.col("runtime_fb")
    memory = _pick(sv, rt, "memory")
    sessions = _pick(sv, rt, "sessions")
    threadpool = _pick(sv, rt, "threadpool")
    threads_list = F.try_variant_get(_pick(sv, rt, "threads"), "$", "array<variant>")
    cols = [
        "poll_id",
        "app_id",
        "instance_index",
        "ts",
        "has_runtime",
        "has_server",
        J.get(_pick(sv, rt, "java_version"), "$", "string").alias("java_version"),
        J.get(memory, "$.used_heap", "bigint").alias("used_heap"),
        J.get(memory, "$.committed_heap", "bigint").alias("committed_heap"),
        J.get(memory, "$.max_heap", "bigint").alias("max_heap"),
        J.get(memory, "$.used_nonheap", "bigint").alias("used_nonheap"),
        J.get(sessions, "$.named_users", "bigint").alias("named_users"),
        J.get(sessions, "$.anonymous_sessions", "bigint").alias("anonymous_sessions"),
        J.get(threadpool, "$.threads", "int").alias("threads"),
        J.get(threadpool, "$.idle_threads", "int").alias("idle_threads"),
        F.when(threads_list.isNotNull(), F.size(threads_list)).alias("thread_traces"),
        counter_map(_pick(sv, rt, "requests")).alias("requests"),
        counter_map(_pick(sv, rt, "connectionbus")).alias("connectionbus"),
    ]
    if keep_documents:
        cols += [memory.alias("memory"), counter_map(_pick(sv, rt, "cache")).alias("cache"), "server_fb", "runtime_fb"]
    return polls.select(*cols)


MERGED_COLUMNS = [
    "poll_id",
    "app_id",
    "instance_index",
    "ts",
    "has_runtime",
    "has_server",
    "java_version",
    "used_heap",
    "committed_heap",
    "max_heap",
    "used_nonheap",
    "named_users",
    "anonymous_sessions",
    "threads",
    "idle_threads",
    "thread_traces",
    "requests",
    "connectionbus",
]
