"""Jobs over the app dimension (``apps``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.tags import strict_tags
from fleetlens.functions.versions import support_status
from fleetlens.operators.metrics import host_label
from fleetlens.sources.tables import read_table

DEFAULT_ENV = "none"


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def resolve_instance_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag map, host label and the service, env and version labels of every app."""
    return instance_labels(read_table(spark, base_dir, "apps"))


def instance_labels(apps: DataFrame) -> DataFrame:
    """The labels an app's telemetry is published under.

    service: the override, else a non-empty service tag (an empty one skips
    straight to the host label), else a non-empty app tag, else the host
    label. env and version: the override, else the tag, else 'none' or the
    model version. label_string lists the tags sorted by key, then the
    env, service and version labels whose keys the tags do not already have.
    """
    tags = F.col("tags")
    ov = F.col("overrides")
    host = F.col("host_label")
    service_tag = tags.getItem("service")
    app_tag = tags.getItem("app")
    service = (
        F.when(_non_empty(ov.getItem("service")), ov.getItem("service"))
        .when(F.map_contains_key(tags, F.lit("service")), F.when(service_tag != "", service_tag).otherwise(host))
        .when(_non_empty(app_tag), app_tag)
        .otherwise(host)
    )
    env = (
        F.when(_non_empty(ov.getItem("env")), ov.getItem("env"))
        .when(F.map_contains_key(tags, F.lit("env")), tags.getItem("env"))
        .otherwise(F.lit(DEFAULT_ENV))
    )
    version = (
        F.when(_non_empty(ov.getItem("version")), ov.getItem("version"))
        .when(F.map_contains_key(tags, F.lit("version")), tags.getItem("version"))
        .otherwise(F.col("model_version"))
    )
    base = apps.select(
        "app_id",
        strict_tags(F.col("tags_json")).alias("tags"),
        host_label(F.col("uri")).alias("host_label"),
        "overrides",
        "model_version",
    )
    labelled = base.select("app_id", "tags", "host_label", service.alias("service"), env.alias("env"), version.alias("version"))

    def extra(key: str) -> Column:
        return F.when(~F.map_contains_key(tags, F.lit(key)), F.concat(F.lit(f"{key}:"), F.col(key)))

    sorted_tags = F.transform(
        F.array_sort(F.map_entries(tags)), lambda e: F.concat(e.getField("key"), F.lit(":"), e.getField("value"))
    )
    label_string = F.concat_ws(",", sorted_tags, extra("env"), extra("service"), extra("version"))
    return labelled.withColumn("label_string", label_string)


def fleet_support_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apps per tier and support status of their configured runtime version."""
    apps = read_table(spark, base_dir, "apps").dropDuplicates(["app_id"])
    return apps.groupBy("tier", support_status(F.col("runtime_version")).alias("status")).agg(
        F.count("*").alias("apps")
    )


# Reference SQL (DuckDB) used by the tests.

FLEET_SUPPORT_INVENTORY_SQL = """
WITH v AS (
  SELECT tier, regexp_extract(trim(runtime_version), '^([0-9]+(\\.[0-9]+){0,3})', 1) AS v
  FROM apps),
p AS (
  SELECT tier, v, list_transform(string_split(v, '.'), lambda x: TRY_CAST(x AS INTEGER)) AS parts FROM v),
s AS (
  SELECT tier,
         CASE WHEN v IS NULL OR v = '' OR parts[1] IS NULL THEN 'unknown'
              WHEN parts[1] < 6 THEN 'not_implemented'
              WHEN parts[1] = 8 AND parts[2] = 24 THEN 'extended'
              WHEN parts[1] < 9 THEN 'end_of_support'
              WHEN (parts[1] = 9 AND parts[2] = 24) OR (parts[1] = 10 AND parts[2] = 24) OR parts[1] = 11
                THEN 'maintained'
              ELSE 'unmaintained' END AS status
  FROM p)
SELECT tier, status, count(*) AS apps FROM s GROUP BY ALL
"""
