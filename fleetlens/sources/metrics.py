"""Reader for metric envelopes posted by the metrics agent.

An envelope is ``{"metrics": [point, ...]}``; a point has ``name``, ``tags``
(object of strings), ``fields`` (object) and ``timestamp`` (epoch seconds).
The reader keeps every accepted point and quarantines the rest with the raw
text and an error code instead of failing:

- ``bad_envelope``: the body is not a JSON object holding a ``metrics`` array;
- ``no_fields``: a point without a ``fields`` object (its siblings are kept).

Each body is parsed once into VARIANT, which keeps integers, decimals and
strings apart; the one-row-per-field ``samples`` form carries numbers as
double and strings as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions.maps import empty_map

BAD_ENVELOPE = "bad_envelope"
NO_FIELDS = "no_fields"


def parse_envelopes(batches: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per point, plus one row per rejected batch.

    Input columns: batch_id, app_id, instance_index, received_at, body. A
    batch_id landed several times is read once. Output columns: batch_id,
    app_id, instance_index, received_at, pos, name, tags, fields (map of
    VARIANT), ts, error, raw. Streams pass ``dedupe=False`` and rely on
    their sink being idempotent instead of unbounded de-duplication state.
    """
    doc = J.parse_document(F.col("body"))
    src = batches.select("batch_id", "app_id", "instance_index", "received_at", "body")
    if dedupe:
        src = src.dropDuplicates(["batch_id"])
    env = (
        src.select(
            "batch_id",
            "app_id",
            "instance_index",
            "received_at",
            "body",
            F.try_variant_get(doc, "$.metrics", "array<variant>").alias("metrics"),
        )
    )
    exploded = env.select(
        "batch_id",
        "app_id",
        "instance_index",
        "received_at",
        "body",
        (F.col("metrics").isNull()).alias("bad_envelope"),
        F.posexplode_outer("metrics").alias("pos", "point"),
    ).filter(F.col("bad_envelope") | F.col("pos").isNotNull())

    point = F.col("point")
    fields = F.try_variant_get(point, "$.fields", "map<string,variant>")
    error = F.when(F.col("bad_envelope"), F.lit(BAD_ENVELOPE)).when(fields.isNull(), F.lit(NO_FIELDS))
    return exploded.select(
        "batch_id",
        "app_id",
        "instance_index",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(point, "$.name", "string").alias("name"),
        F.coalesce(F.try_variant_get(point, "$.tags", "map<string,string>"), empty_map()).alias("tags"),
        fields.alias("fields"),
        F.timestamp_seconds(F.try_variant_get(point, "$.timestamp", "decimal(20,6)")).alias("ts"),
        error.alias("error"),
        F.when(F.col("bad_envelope"), F.col("body")).when(fields.isNull(), F.to_json(point)).alias("raw"),
    )


def accepted_points(points: DataFrame) -> DataFrame:
    return points.filter(F.col("error").isNull()).drop("error", "raw")


def rejected_records(points: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected batch or point with its raw text."""
    return points.filter(F.col("error").isNotNull()).select(
        "batch_id", "app_id", "instance_index", "received_at", "pos", "error", "raw"
    )


def point_samples(points: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """One row per field of each accepted point (the ``samples`` table)."""
    cols = ["batch_id", "pos", "app_id", "instance_index", "ts", "name", "tags"]
    if keep_arrival:
        cols.append("received_at")
    exploded = accepted_points(points).select(*cols, F.explode("fields").alias("field", "fv"))
    fv = F.col("fv")
    return exploded.select(
        *cols,
        "field",
        J.number_value(fv).alias("value"),
        J.text_value(fv).alias("value_text"),
    )


def read_metric_samples(batches: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Envelopes straight to samples, rejects dropped (see ``rejected_records``)."""
    return point_samples(parse_envelopes(batches), keep_arrival=keep_arrival)


SAMPLE_COLUMNS = [
    "batch_id",
    "pos",
    "app_id",
    "instance_index",
    "ts",
    "name",
    "tags",
    "field",
    "value",
    "value_text",
]
