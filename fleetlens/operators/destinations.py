"""Metric points prepared for the monitoring services that receive them.

Each service expects default tags of its own. The tags that an app's users set
beat these defaults, and the tags of a point beat both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.maps import prefer
from fleetlens.functions.tags import strict_tags
from fleetlens.operators.metrics import host_label

#: Default tags per service: tag name and the column that gives its value.
DESTINATION_DEFAULTS = {
    "newrelic": {
        "application_name": "host_label",
        "instance_index": "instance_index",
        "environment_id": "environment_id",
        "hostname": "uri",
        "runtime_version": "runtime_version",
        "model_version": "model_version",
    },
    "datadog": {"service": "service"},
    "dynatrace": {"app": "app_id", "instance_index": "instance_index"},
}


def destination_dimension(apps: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per app with every value a default tag can take, and its ``user_tags``.

    ``labels`` holds ``app_id`` and the ``service`` that the app's telemetry is published under.
    """
    dimension = apps.select(
        "app_id", "uri", "environment_id", "runtime_version", "model_version",
        host_label(F.col("uri")).alias("host_label"), strict_tags(F.col("tags_json")).alias("user_tags"),
    )
    return dimension.join(labels.select("app_id", "service"), "app_id", "left")


def destination_tags(
    points: DataFrame, dimension: DataFrame, defaults: dict[str, dict[str, str]] = DESTINATION_DEFAULTS,
) -> DataFrame:
    """One row per destination and point with the tags that this destination gets.

    ``points`` has ``batch_id``, ``pos``, ``name``, ``tags``, ``app_id`` and ``instance_index``;
    ``dimension`` is that of ``destination_dimension``. A default without a value is left out, while an
    empty user tag still replaces its default. Points of unknown apps get the
    defaults that the point itself can give. The points are read once for all destinations.
    """
    joined = points.join(dimension, "app_id", "left")
    user_tags = F.coalesce("user_tags", F.create_map().cast("map<string,string>"))

    def tags(columns: dict[str, str]) -> Column:
        pairs = [part for tag, column in columns.items() for part in (F.lit(tag), F.col(column).cast("string"))]
        known = F.map_filter(F.create_map(*pairs), lambda _, value: value.isNotNull())
        return prefer(F.col("tags"), prefer(user_tags, known))

    copies = F.array(*[F.struct(F.lit(name).alias("destination"), tags(columns).alias("tags")) for name, columns in defaults.items()])
    return joined.select("batch_id", "pos", "name", F.explode(copies).alias("copy")).select(
        "copy.destination", "batch_id", "pos", "name", "copy.tags"
    )
