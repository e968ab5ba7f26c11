"""Stats documents per instance poll, their series, and their delivery.

A document gathers what one instance reports at one poll: runtime and JVM
figures from the admin answers, health, critical-log count, process memory
from the latest memory-map dump, and for the leader instance of a paid app
the database and storage statistics of the latest catalog poll. Which
sections appear follows the section flags of the poll (tier, leader role,
push setting, runtime version). Delivery hands each document to a
caller-supplied sender inside ``mapInPandas`` and diverts every failure
(an exception or a status other than 200) to a fallback sink.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sequences import carry_forward

SERIES_COLUMNS = ["poll_id", "app_id", "instance_index", "ts", "family", "series", "value"]


def _long(df: DataFrame, family: str, pairs: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias("series"), v.cast("double").alias("value")) for n, v in pairs])
    return df.select("poll_id", "app_id", "instance_index", "ts", F.lit(family).alias("family"), F.inline(arr)).filter(
        F.col("value").isNotNull()
    )


def snapshot_series(stats: DataFrame, memory: DataFrame, request_name: Callable[[Column], Column]) -> DataFrame:
    """Eight families of series per poll, long form (poll, family, series, value).

    stats: merged admin stats with ``cache``; memory: process memory rows.
    Families: requests (one series per handler), statements (connection bus
    counters), sessions, heap, threadpool, cache, threads (stack traces) and
    process_memory.
    """
    def entries(family: str, pairs: list[tuple[Column, Column]]) -> Column:
        return F.array(*[F.struct(F.lit(family).alias("family"), n.alias("series"), v.cast("double").alias("value")) for n, v in pairs])

    def map_entries(family: str, m: Column, name: Callable[[Column], Column]) -> Column:
        return F.transform(
            F.map_entries(F.coalesce(m, F.expr("cast(map() as map<string,bigint>)"))),
            lambda e: F.struct(
                F.lit(family).alias("family"), name(e.getField("key")).alias("series"), e.getField("value").cast("double").alias("value")
            ),
        )

    lit = F.lit
    families = F.concat(
        map_entries("requests", F.col("requests"), request_name),
        map_entries("statements", F.col("connectionbus"), lambda k: k),
        entries("sessions", [(lit("named_users"), F.col("named_users")), (lit("anonymous_sessions"), F.col("anonymous_sessions"))]),
        entries(
            "heap",
            [
                (lit("used"), F.col("used_heap")),
                (lit("committed"), F.col("committed_heap")),
                (lit("max"), F.col("max_heap")),
                (lit("free"), F.col("max_heap") - F.col("used_heap")),
            ],
        ),
        entries(
            "threadpool",
            [
                (lit("threads"), F.col("threads")),
                (lit("idle_threads"), F.col("idle_threads")),
                (lit("active_threads"), F.col("threads") - F.col("idle_threads")),
            ],
        ),
        map_entries("cache", F.col("cache"), lambda k: k),
        entries("threads", [(lit("traces"), F.col("thread_traces"))]),
    )
    # One pass over the stats: every family of a poll in one array, exploded once.
    parts = [
        stats.select("poll_id", "app_id", "instance_index", "ts", F.inline(families)).filter(F.col("value").isNotNull())
    ]
    mem_cols = ["nativecode", "jar", "nativemem", "stacks", "other", "total", "codecache", "javaheap"]
    mem = memory.join(stats.select("poll_id", "ts"), "poll_id", "inner")
    parts.append(_long(mem, "process_memory", [(c, F.col(c)) for c in mem_cols]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*SERIES_COLUMNS)


def attach_latest(
    polls: DataFrame, events: DataFrame, series: list[str], payload: str, out_col: str
) -> DataFrame:
    """Give each poll the ``payload`` of the latest event of its series at or before its time.

    An as-of join written as a merged timeline with a bucketed carry-forward
    (see ``carry_forward``), so no pair of rows is ever formed and a hot
    series is spread over many tasks. ``events`` must have the series
    columns, ``ts`` and ``payload``.
    """
    p = polls.withColumn("_kind", F.lit(1)).withColumn(payload, F.lit(None).cast(events.schema[payload].dataType))
    e = events.select(*series, "ts", payload).withColumn("_kind", F.lit(0))
    for c in p.columns:
        if c not in e.columns:
            e = e.withColumn(c, F.lit(None).cast(p.schema[c].dataType))
    timeline = p.unionByName(e.select(*p.columns))
    filled = carry_forward(timeline, series, ["ts", "_kind"], payload, ts_col="ts", out_col=out_col)
    return filled.filter(F.col("_kind") == 1).drop("_kind", payload)


def failures_by_poll(polls: DataFrame, failures: DataFrame) -> DataFrame:
    """``(poll_id, errors, ooms)``: the JVM failures logged since the instance's poll before.

    ``failures`` holds ``app_id``, ``instance_index``, ``ts``, ``errors`` and ``ooms``. Each failure counts once, for the first
    poll at or after it; it finds that poll as the latest one on a time line that runs backwards.
    """
    series = ["app_id", "instance_index"]
    backwards = F.timestamp_micros(-F.unix_micros("ts"))
    moments = polls.groupBy(*series, "ts").agg(F.min("poll_id").alias("poll_id")).withColumn("ts", backwards)
    logged = failures.where("ts IS NOT NULL AND (errors > 0 OR ooms > 0)").withColumn("ts", backwards)
    met = attach_latest(logged, moments, series, "poll_id", "met").where("met IS NOT NULL")
    return met.groupBy(F.col("met").alias("poll_id")).agg(F.sum("errors").alias("errors"), F.sum("ooms").alias("ooms"))


#: Health and diagnosis of a paid instance that answered nothing at a poll.
NO_ANSWER = (4, "Unable to retrieve metrics")


def assemble_documents(
    polls: DataFrame,
    sections: DataFrame,
    stats: DataFrame,
    health: DataFrame,
    critical: DataFrame,
    memory: DataFrame,
    database: DataFrame,
    apps: DataFrame,
    failures: DataFrame,
) -> DataFrame:
    """One JSON document per instance poll with the sections the poll may report.

    polls: poll_id, app_id, instance_index, ts and whether any question was answered. sections: flags per poll.
    stats: merged admin stats. health: poll_id, health, diagnosis. critical:
    poll_id, count. memory: process memory per poll. database: per catalog
    poll app_id, ts and a ``database`` struct (sizes, connections, storage).
    failures: JVM errors and ooms per poll (``failures_by_poll``); a poll without any has 0 of both.
    All inputs except ``database`` are keyed by poll_id and join on it;
    ``database`` attaches as of the poll time per app. A paid instance that answered
    nothing gets a document with its health alone.
    """
    db_struct = database.select("app_id", "ts", F.col("database").alias("_db"))
    with_db = attach_latest(polls, db_struct, ["app_id"], "_db", "db")
    s = stats.select(
        "poll_id",
        F.struct(
            F.struct("named_users", "anonymous_sessions").alias("sessions"),
            F.struct("used_heap", "committed_heap", "max_heap", "used_nonheap").alias("memory"),
            F.struct("threads", "idle_threads").alias("threadpool"),
            "requests",
            "connectionbus",
            "thread_traces",
        ).alias("runtime"),
        F.struct("named_users", "anonymous_sessions").alias("only_sessions"),
    )
    mem = memory.select(
        "poll_id",
        F.struct("nativecode", "jar", "nativemem", "stacks", "other", "total", "codecache", "javaheap", "active_threads").alias("mem"),
        F.struct("nativecode", "jar", "nativemem", "other", "stacks").alias("smaps_mem"),
    )
    joined = (
        with_db.join(
            sections.select("poll_id", *[F.col(c).alias(f"_f_{c}") for c in sections.columns if c not in ("poll_id", "app_id", "instance_index")]),
            "poll_id",
            "left",
        )
        .join(s, "poll_id", "left")
        .join(health.select("poll_id", "health", "diagnosis"), "poll_id", "left")
        .join(critical.select("poll_id", F.col("count").alias("critical_logs_count")), "poll_id", "left")
        .join(mem, "poll_id", "left")
        .join(failures.select("poll_id", "errors", "ooms"), "poll_id", "left")
        .join(apps.select("app_id", "runtime_version"), "app_id", "left")
    )

    def flag(name: str) -> Column:
        return F.coalesce(F.col(f"_f_{name}"), F.lit(False))

    runtime = F.when(flag("runtime_full"), F.col("runtime"))
    if_blank = F.col("runtime").withField("sessions", F.col("runtime.sessions").withField("named_users", F.lit(None).cast("bigint")))
    runtime = F.when(flag("runtime_full") & flag("user_sessions_blank"), if_blank).otherwise(runtime)
    stamp = [
        F.trim(F.col("runtime_version")).alias("runtime_version"),
        F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.col("instance_index").alias("instance_index"),
    ]
    jvm = F.struct(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("errors", "ooms")])
    doc = F.struct(
        *stamp,
        F.when(flag("database"), F.col("db").getField("database")).alias("database"),
        F.when(flag("storage"), F.col("db").getField("storage")).alias("storage"),
        F.when(flag("health"), F.struct("health", "diagnosis")).alias("health"),
        F.when(flag("critical_logs"), F.coalesce(F.col("critical_logs_count"), F.lit(0))).alias("critical_logs_count"),
        F.when(flag("jvm"), jvm).alias("jvm"),
        runtime.alias("runtime"),
        F.when(flag("runtime_full"), F.col("mem")).alias("memory"),
        F.when(flag("smaps_memory"), F.col("smaps_mem")).alias("smaps_memory"),
        F.when(flag("sessions"), F.col("only_sessions")).alias("sessions"),
    )
    score, diagnosis = NO_ANSWER
    silent = F.struct(*stamp, F.struct(F.lit(score).alias("health"), F.lit(diagnosis).alias("diagnosis")).alias("health"))
    # Every paid instance reports its JVM failures, so that section tells paid instances apart.
    return joined.select(
        "poll_id",
        "app_id",
        "instance_index",
        "ts",
        F.trim(F.col("runtime_version")).alias("runtime_version"),
        F.when(flag("jvm") & ~F.col("answered"), F.to_json(silent)).otherwise(F.to_json(doc)).alias("document"),
    )


DELIVERY_SCHEMA = (
    "poll_id bigint, app_id string, instance_index int, ts timestamp, status int, delivered boolean, "
    "error string, document string"
)


def deliver_with_fallback(documents: DataFrame, send: Callable[[pd.DataFrame], pd.Series], keep_delivered: bool = False) -> DataFrame:
    """Send documents batch by batch; report per document whether it was delivered.

    ``send`` receives a pandas DataFrame of documents (poll_id, app_id,
    instance_index, ts, document) and returns the HTTP-like status of each.
    An exception fails the whole batch with its text as the error. A status
    other than 200 is a failure; failed rows keep their document for the
    fallback sink (``stored_deliveries``); with ``keep_delivered``, all rows do. Delivery is at least once: a retried task
    sends its batch again, and poll_id is the idempotency key.
    """
    cols = ["poll_id", "app_id", "instance_index", "ts", "document"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[["poll_id", "app_id", "instance_index", "ts"]].copy()
            try:
                status = pd.Series(send(batch[cols]), index=batch.index).astype("Int64")
                out["status"] = status.astype("Int32")
                out["delivered"] = (status == 200).fillna(False).astype(bool)
                out["error"] = [None if ok else f"status {s}" for ok, s in zip(out["delivered"], status)]
            except Exception as exc:  # the sender failed: the whole batch goes to the fallback
                out["status"] = pd.array([None] * len(batch), dtype="Int32")
                out["delivered"] = False
                out["error"] = f"{type(exc).__name__}: {exc}"
            out["document"] = [None if ok and not keep_delivered else d for ok, d in zip(out["delivered"], batch["document"])]
            yield out

    return documents.select(*cols).mapInPandas(run, DELIVERY_SCHEMA)


def stored_deliveries(deliveries: DataFrame, dst: str) -> DataFrame:
    """Run a delivery once, store its outcome in the new folder ``dst`` and return what was stored.

    ``delivered=false`` below ``dst`` is the fallback: every failed document with its error.
    ``delivered=true`` holds the receipts, or the documents where ``deliveries`` keeps them. Both come from one run that Spark commits as a
    whole, so an executor that is lost leaves no half-written outcome. Whatever reads the result
    reads the stored rows and sends nothing again.
    """
    deliveries.write.partitionBy("delivered").parquet(dst)
    return deliveries.sparkSession.read.schema(deliveries.schema).parquet(dst).select(*deliveries.columns)


def failed_documents(deliveries: DataFrame) -> DataFrame:
    """The stored documents that a collector did not take, in the form in which they can be sent again."""
    return deliveries.where(~F.col("delivered")).select("poll_id", "app_id", "instance_index", "ts", "document")
