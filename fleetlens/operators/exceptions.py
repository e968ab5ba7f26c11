"""Stack traces in error logs, grouped by exception and the place that threw it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_LEVELS = ("ERROR", "CRITICAL")
_SPACE = " \t\n\x0b\f\r"
#: The first line after the message's own that names a place in the code, up to its file.
_FRAME = r"\n[^\S\n]+at ([^(\n]*)"


def exception_groups(records: DataFrame) -> DataFrame:
    """How often, where and since when each exception occurs.

    ``records`` are parsed log records, which may repeat offsets. The exception is the first line
    of the message up to its first colon. Messages without a stack trace are left out.
    """
    message = F.col("message")
    traces = records.where(F.col("level").isin(*ERROR_LEVELS) & message.rlike(_FRAME)).select(
        "offset", "app_id", "instance_index", "ts",
        F.btrim(F.regexp_extract(message, r"^([^:\n]*)", 1), F.lit(_SPACE)).alias("exception"),
        F.btrim(F.regexp_extract(message, _FRAME, 1), F.lit(_SPACE)).alias("frame"),
    )
    # Counted per instance, then per app, then over all: each step combines rows before it moves them,
    # so a very common exception is a few rows by the time it is in one place.
    group = ["exception", "frame"]
    instances = traces.dropDuplicates(["offset"]).groupBy(*group, "app_id", "instance_index").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")
    )
    seen = [F.sum("occurrences").alias("occurrences"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    apps = instances.groupBy(*group, "app_id").agg(*seen, F.count(F.lit(1)).alias("instances"))
    groups = apps.groupBy(*group).agg(*seen, F.count(F.lit(1)).alias("apps"), F.sum("instances").alias("instances"))
    return groups.select(*group, "occurrences", "apps", "instances", "first_seen", "last_seen")
