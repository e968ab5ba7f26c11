"""Metric jobs over the landed ``metric_batches`` (and ``apps``) tables.

Each job is a function of ``(spark, base_dir)`` returning a DataFrame; the
caller decides whether to collect, write or stream it.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.versions import support_status
from fleetlens.operators import daily_summary, destinations
from fleetlens.operators import metrics as M
from fleetlens.session import scratch_path
from fleetlens.sources import metrics as S
from fleetlens.plans.dimension import instance_labels
from fleetlens.plans.statsd import statsd_rollup
from fleetlens.sources.sinks import write_quarantine, write_samples
from fleetlens.sources.tables import read_table

# Parameters of the named-filter jobs when run as fleet reports.
DEFAULT_ALLOW = "mx.runtime, jvm.memory,"
DEFAULT_DENY = None
DEFAULT_TAG_KEEP = {"KPI": ["true"]}
DEFAULT_NAME_DROP = [M.LOGIN_METRIC]
DEFAULT_DROP_TAGS = ["host"]


def _points(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.parse_envelopes(read_table(spark, base_dir, "metric_batches"))


def _samples(spark: SparkSession, base_dir: str, keep_arrival: bool = False) -> DataFrame:
    return S.point_samples(_points(spark, base_dir), keep_arrival=keep_arrival)


def metric_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed envelopes as one row per point field (the samples table)."""
    return _samples(spark, base_dir).select(*S.SAMPLE_COLUMNS)


def metric_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of rejected batches and points, with raw text."""
    return S.rejected_records(_points(spark, base_dir))


def flatten_metric_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    tree = M.flatten_metric_tree(_samples(spark, base_dir))
    return tree.select("batch_id", "pos", "field", "path", "aggregator", "ts", "value", "value_text")


def metric_tree_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest value per instance and tree path of unmarked points."""
    samples = _samples(spark, base_dir, keep_arrival=True).filter(~M.is_marked(F.col("tags")))
    tree = M.flatten_metric_tree(samples)
    latest = M.latest_per_key(tree, ["app_id", "instance_index", "path"], ["ts", "value", "value_text"])
    return latest.select(
        "app_id", "instance_index", "path", "ts", "value", "value_text", F.lit(M.TREE_AGGREGATOR).alias("aggregator")
    )


def filter_metric_prefixes(spark: SparkSession, base_dir: str, preset: str = "standard") -> DataFrame:
    kept = M.filter_prefixes(_samples(spark, base_dir), preset)
    return kept.select("batch_id", "pos", "field", "name")


def filter_allow_deny(
    spark: SparkSession,
    base_dir: str,
    allow: str | None = DEFAULT_ALLOW,
    deny: str | None = DEFAULT_DENY,
    deny_all: bool = False,
) -> DataFrame:
    kept = M.filter_allow_deny(_samples(spark, base_dir), allow, deny, deny_all)
    return kept.select("batch_id", "pos", "field", "name")


def filter_by_tags(spark: SparkSession, base_dir: str, keep=None, drop=None) -> DataFrame:
    keep = DEFAULT_TAG_KEEP if keep is None else keep
    kept = M.filter_tags(_samples(spark, base_dir), keep=keep, drop=drop)
    return kept.select("batch_id", "pos", "field", "tags")


def filter_by_names(spark: SparkSession, base_dir: str, keep=None, drop=None) -> DataFrame:
    drop = DEFAULT_NAME_DROP if drop is None else drop
    named = M.normalize_names(_samples(spark, base_dir))
    return M.filter_names(named, keep=keep, drop=drop).select("batch_id", "pos", "field", "name")


def project_point_tags(spark: SparkSession, base_dir: str, keep_tags=None, drop_tags=None, drop_fields=None) -> DataFrame:
    drop_tags = DEFAULT_DROP_TAGS if drop_tags is None else drop_tags
    out = M.project_point(_samples(spark, base_dir), keep_tags=keep_tags, drop_tags=drop_tags, drop_fields=drop_fields)
    return out.select("batch_id", "pos", "field", "tags")


def normalize_metric_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.normalize_names(_samples(spark, base_dir)).select("batch_id", "pos", "field", "name")


def routed_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard preset, underscored names, then every matching route."""
    samples = M.filter_prefixes(_samples(spark, base_dir), "standard")
    return M.route_metrics(M.normalize_names(samples))


def metric_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    return routed_samples(spark, base_dir).select(
        "route", "batch_id", "pos", "field", "app_id", "instance_index", "ts", "name", "tags", "value", "value_text"
    )


def enrich_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    enriched = M.enrich_metrics(_samples(spark, base_dir), read_table(spark, base_dir, "apps"))
    return enriched.select("batch_id", "pos", "field", "tags")


def destination_metric_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point of the 'apm' route once per monitoring service, with that service's default tags."""
    apps = read_table(spark, base_dir, "apps")
    points = routed_samples(spark, base_dir).where(F.col("route") == "apm").dropDuplicates(["batch_id", "pos"])
    return destinations.destination_tags(points, destinations.destination_dimension(apps, instance_labels(apps)))


def alias_bean_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog = spark.createDataFrame(
        M.default_bean_catalog(), "bean string, attribute string, metric string, kind string"
    )
    return M.alias_bean_metrics(_samples(spark, base_dir), catalog)


def resample_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.resample_metrics(_samples(spark, base_dir, keep_arrival=True))


def merge_metric_day(spark: SparkSession, base_dir: str, table: str, day: datetime.date) -> None:
    """Merge the metric batches that arrived on ``day`` (UTC) into the daily summary stored at ``table``."""
    start = datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc)
    received = F.col("received_at")
    arrived = read_table(spark, base_dir, "metric_batches").where((received >= start) & (received < start + datetime.timedelta(days=1)))
    daily_summary.merge_arrivals(S.read_metric_samples(arrived, keep_arrival=True), table, day.isoformat())


def metric_daily_refresh(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """The daily metric summary after one merge for each day of arrival, oldest first.

    ``table`` is where the summary is kept; without it, a new one is made.
    """
    table = table or scratch_path(spark, f"metric-days-{uuid.uuid4().hex}")
    days = read_table(spark, base_dir, "metric_batches").select(F.to_date("received_at").alias("day")).distinct().orderBy("day")
    for row in days.collect():
        merge_metric_day(spark, base_dir, table, row["day"])
    return daily_summary.read_summary(spark, table)


def integration_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct apps and instances reporting each integration per UTC day."""
    pts = S.accepted_points(_points(spark, base_dir))
    name = F.col("tags").getItem("integration_name")
    usage = pts.filter((F.col("name") == "integration_usage") & (F.coalesce(name, F.lit("")) != "")).select(
        name.alias("integration_name"), F.to_date("ts").alias("day"), "app_id", "instance_index"
    )
    return usage.groupBy("integration_name", "day").agg(
        F.count_distinct("app_id").alias("apps"),
        F.count_distinct("app_id", "instance_index").alias("instances"),
    )


def version_support_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apps per support status of their newest reported runtime version."""
    pts = S.accepted_points(_points(spark, base_dir))
    reported = pts.filter(
        (F.col("name") == "runtime_version") & F.col("tags").getItem("version").isNotNull()
    ).withColumn("version", F.col("tags").getItem("version"))
    latest = M.latest_per_key(reported, ["app_id"], ["version"])
    return latest.groupBy(support_status(F.col("version")).alias("status")).agg(F.count("*").alias("apps"))


def login_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins per app and minute from the login route."""
    logins = routed_samples(spark, base_dir).filter(F.col("route") == "logins")
    per_point = logins.select(
        "batch_id",
        "pos",
        "app_id",
        F.date_trunc("minute", "ts").alias("minute"),
        F.nullif(F.col("tags").getItem("user"), F.lit("")).alias("user"),
        F.coalesce(F.col("tags").getItem("anonymous_upgrade") == "true", F.lit(False)).alias("anon"),
    ).dropDuplicates(["batch_id", "pos"])
    return per_point.groupBy("app_id", "minute").agg(
        F.count("*").alias("logins"),
        F.count_distinct("user").alias("users"),
        F.count_if("anon").alias("anonymous_upgrades"),
    )


def merge_metric_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope samples and StatsD rollups in one table, duplicates kept, origin marked."""
    envelope = metric_ingest(spark, base_dir).select(
        F.lit("envelope").alias("origin"), "app_id", "instance_index", "ts", "name", "tags", "field", "value", "value_text"
    )
    return M.merge_metric_streams(envelope, statsd_rollup(spark, base_dir))


# Reference SQL (DuckDB) used by the tests: envelopes parsed with DuckDB's JSON
# functions into one row per point field (with the batch's received_at for arrival order).

METRIC_INGEST_SQL = """
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM metric_batches),
e AS (
  SELECT batch_id, app_id, instance_index, received_at, CAST(body AS JSON) AS doc
  FROM b WHERE json_valid(body)),
m AS (
  SELECT batch_id, app_id, instance_index, received_at, json_extract(doc, '$.metrics') AS ms
  FROM e WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.metrics') = 'ARRAY'),
p AS (
  SELECT batch_id, app_id, instance_index, received_at, ms, unnest(range(CAST(json_array_length(ms) AS BIGINT))) AS pos
  FROM m),
q AS (
  SELECT batch_id, app_id, instance_index, received_at, pos, json_extract(ms, '$[' || pos || ']') AS pt FROM p),
f AS (
  SELECT batch_id, app_id, instance_index, received_at, pos,
         json_extract_string(pt, '$.name') AS name,
         coalesce(CAST(json_extract(pt, '$.tags') AS MAP(VARCHAR, VARCHAR)), MAP {}) AS tags,
         to_timestamp(CAST(json_extract(pt, '$.timestamp') AS DOUBLE)) AS ts,
         unnest(map_entries(CAST(json_extract(pt, '$.fields') AS MAP(VARCHAR, JSON)))) AS kv
  FROM q WHERE json_type(pt, '$.fields') = 'OBJECT')
SELECT batch_id, CAST(pos AS INTEGER) AS pos, app_id, instance_index, received_at, ts, name, tags, kv.key AS field,
       CASE WHEN json_type(kv.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value,
       CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$') END AS value_text
FROM f
"""


# Unmarked points flattened to tree paths, newest value per path.

METRIC_TREE_LATEST_SQL = """
WITH b AS (SELECT DISTINCT ON (batch_id) * FROM metric_batches),
e AS (
  SELECT batch_id, app_id, instance_index, received_at, CAST(body AS JSON) AS doc
  FROM b WHERE json_valid(body)),
m AS (
  SELECT batch_id, app_id, instance_index, received_at, json_extract(doc, '$.metrics') AS ms
  FROM e WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.metrics') = 'ARRAY'),
p AS (
  SELECT batch_id, app_id, instance_index, received_at, ms,
         unnest(range(CAST(json_array_length(ms) AS BIGINT))) AS pos
  FROM m),
q AS (
  SELECT batch_id, app_id, instance_index, received_at, pos,
         json_extract(ms, '$[' || pos || ']') AS pt
  FROM p),
pts AS (
  SELECT batch_id, app_id, instance_index, received_at, pos,
         json_extract_string(pt, '$.name') AS name,
         coalesce(CAST(json_extract(pt, '$.tags') AS MAP(VARCHAR, VARCHAR)), MAP {}) AS tags,
         to_timestamp(CAST(json_extract(pt, '$.timestamp') AS DOUBLE)) AS ts,
         json_extract(pt, '$.fields') AS fields
  FROM q WHERE json_type(pt, '$.fields') = 'OBJECT'),
f AS (
  SELECT *, unnest(map_entries(CAST(fields AS MAP(VARCHAR, JSON)))) AS kv FROM pts),
s AS (
  SELECT app_id, instance_index, received_at, batch_id, pos, ts, tags,
         'Custom Metrics|Mx Runtime Statistics|'
           || CASE WHEN kv.key = 'value' THEN name ELSE name || '_' || kv.key END
           || CASE WHEN coalesce(tags['area'], '') <> '' THEN '|' || tags['area'] ELSE '' END
           || CASE WHEN coalesce(tags['id'], '') <> '' THEN '|' || tags['id'] ELSE '' END
           || CASE WHEN coalesce(tags['db'], '') <> '' THEN '|Database ''' || tags['db'] || '''' ELSE '' END
           || CASE WHEN coalesce(tags['activity'], '') <> '' THEN '|' || tags['activity'] ELSE '' END
           || CASE WHEN coalesce(tags['microflow'], '') <> '' THEN '|' || tags['microflow'] ELSE '' END AS path,
         CASE WHEN json_type(kv.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(kv.value AS DOUBLE) END AS value,
         CASE WHEN json_type(kv.value) = 'VARCHAR' THEN json_extract_string(kv.value, '$') END AS value_text
  FROM f
  WHERE coalesce(tags['micrometer_metrics'], '') <> 'true' AND coalesce(tags['internal_metrics'], '') <> 'true')
SELECT app_id, instance_index, path, ts, value, value_text, 'OBSERVATION' AS aggregator
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY app_id, instance_index, path
           ORDER BY ts DESC NULLS LAST, received_at, batch_id, pos) AS rn
  FROM s)
WHERE rn = 1
"""


def write_metric_ingest(spark: SparkSession, base_dir: str, samples_dst: str, quarantine_dst: str) -> None:
    """Write the samples table and the quarantine of rejected batches and points."""
    points = _points(spark, base_dir)
    write_samples(S.point_samples(points).select(*S.SAMPLE_COLUMNS), samples_dst)
    write_quarantine(S.rejected_records(points), quarantine_dst)


# Distinct apps and instances per integration and UTC day, over the ingested points.

INTEGRATION_ADOPTION_SQL = (
    "WITH s AS ("
    + METRIC_INGEST_SQL
    + """)
SELECT tags['integration_name'] AS integration_name, CAST(ts AS DATE) AS day,
       count(DISTINCT app_id) AS apps,
       count(DISTINCT app_id || ':' || CAST(instance_index AS VARCHAR)) AS instances
FROM s
WHERE name = 'integration_usage' AND coalesce(tags['integration_name'], '') <> ''
GROUP BY ALL
"""
)


# Support status of each app's newest reported runtime version, counted per status.

VERSION_SUPPORT_REPORT_SQL = (
    "WITH s AS ("
    + METRIC_INGEST_SQL
    + """),
p AS (
  SELECT DISTINCT ON (batch_id, pos) app_id, received_at, batch_id, pos, ts, tags['version'] AS version
  FROM s WHERE name = 'runtime_version' AND tags['version'] IS NOT NULL),
l AS (
  SELECT *, row_number() OVER (
           PARTITION BY app_id ORDER BY ts DESC NULLS LAST, received_at, batch_id, pos) AS rn
  FROM p),
v AS (
  SELECT regexp_extract(trim(version), '^([0-9]+(\\.[0-9]+){0,3})', 1) AS v FROM l WHERE rn = 1),
n AS (
  SELECT v, list_transform(string_split(v, '.'), lambda x: TRY_CAST(x AS INTEGER)) AS parts FROM v)
SELECT CASE WHEN v IS NULL OR v = '' OR parts[1] IS NULL THEN 'unknown'
            WHEN parts[1] < 6 THEN 'not_implemented'
            WHEN parts[1] = 8 AND parts[2] = 24 THEN 'extended'
            WHEN parts[1] < 9 THEN 'end_of_support'
            WHEN (parts[1] = 9 AND parts[2] = 24) OR (parts[1] = 10 AND parts[2] = 24) OR parts[1] = 11
              THEN 'maintained'
            ELSE 'unmaintained' END AS status,
       count(*) AS apps
FROM n GROUP BY 1
"""
)
