"""Reader for raw log lines and for stats documents logged by instances.

Two line shapes land in ``log_lines``:

- ``app``: a JSON object with ``timestamp`` (epoch ms), ``level``, ``node``,
  ``message`` and open extra keys, kept in ``attrs`` (strings as they are,
  other values as JSON text);
- ``console``: ``YYYY-MM-DD HH:MM:SS.fff LEVEL - Node: message``. The leading
  time becomes ``ts`` and is removed; the message may span lines.

Unparsable lines are kept with an ``error`` code (``bad_json``, ``no_time``)
and never fail a job. A source offset landed twice is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions.maps import empty_map

BAD_JSON = "bad_json"
NO_TIME = "no_time"

RESERVED_KEYS = ("timestamp", "level", "node", "message")
CONSOLE_TIME = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) "
CONSOLE_BODY = r"(?s)^([A-Za-z]+) - ([^\n]*?): (.*)$"

LOG_COLUMNS = [
    "offset",
    "app_id",
    "instance_index",
    "received_at",
    "stream",
    "ts",
    "level",
    "node",
    "message",
    "attrs",
    "error",
]


def parse_log_lines(lines: DataFrame, dedupe: bool = True, keep_raw: bool = False) -> DataFrame:
    """Typed log records, one per distinct offset.

    With ``keep_raw``, records with an error also have their line, not masked, in column ``raw``.
    """
    src = lines.select("offset", "app_id", "instance_index", "received_at", "stream", "line")
    if dedupe:
        src = src.dropDuplicates(["offset"])
    line = F.col("line")
    is_app = F.col("stream") == "app"

    # app stream: from_json to map<string,string> keeps string values as they
    # are and renders other values as their JSON text. The hash after the line is
    # found in its place only if the line holds one object and nothing else.
    end = F.xxhash64(line).cast("string")
    listed = F.from_json(
        F.concat(F.lit("["), line, F.lit(',{"end":'), end, F.lit("}]")),
        "array<map<string,string>>", {"allowSingleQuotes": "false"},
    )
    whole = F.filter(F.array(listed), lambda items: F.get(items, F.lit(1)).getItem("end") == end)
    obj = F.get(F.get(whole, F.lit(0)), F.lit(0))
    app_ts = F.timestamp_millis(obj.getItem("timestamp").try_cast("bigint"))
    reserved = F.array(*[F.lit(k) for k in RESERVED_KEYS])
    others = F.map_filter(obj, lambda k, v: ~F.array_contains(reserved, k))
    app_attrs = F.transform_values(others, lambda k, v: F.coalesce(v, F.lit("null")))

    # console stream
    stamp = F.regexp_extract(line, CONSOLE_TIME, 1)
    has_time = stamp != ""
    rest = F.when(has_time, F.substring(line, F.lit(25), F.length(line))).otherwise(line)
    body_ok = rest.rlike(CONSOLE_BODY)
    con_level = F.when(body_ok, F.regexp_extract(rest, CONSOLE_BODY, 1))
    con_node = F.when(body_ok, F.regexp_extract(rest, CONSOLE_BODY, 2))
    con_msg = F.when(body_ok, F.regexp_extract(rest, CONSOLE_BODY, 3)).otherwise(rest)
    con_ts = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))

    app_bad = obj.isNull()
    error = F.when(is_app & app_bad, F.lit(BAD_JSON)).when(~is_app & ~has_time, F.lit(NO_TIME))
    return src.select(
        "offset",
        "app_id",
        "instance_index",
        "received_at",
        "stream",
        F.when(is_app, app_ts).otherwise(con_ts).alias("ts"),
        F.upper(F.when(is_app, obj.getItem("level")).otherwise(con_level)).alias("level"),
        F.when(is_app, obj.getItem("node")).otherwise(con_node).alias("node"),
        F.when(is_app, obj.getItem("message")).otherwise(con_msg).alias("message"),
        F.when(is_app & ~app_bad, app_attrs).otherwise(empty_map()).alias("attrs"),
        error.alias("error"),
        *([F.when(error.isNotNull(), line).alias("raw")] if keep_raw else []),
    )


# Marker in front of a stats document written to the console log.
SNAPSHOT_MARKER = "APP-METRICS: "


def extract_snapshots(lines: DataFrame, marker: str = SNAPSHOT_MARKER) -> DataFrame:
    """Stats documents logged as the marker followed by JSON, one row per line.

    Text that is not one complete JSON object gives error ``bad_json``.
    """
    src = (
        lines.filter((F.col("stream") == "console") & F.col("line").contains(marker))
        .select("offset", "app_id", "instance_index", "received_at", "line")
        .dropDuplicates(["offset"])
    )
    text = F.substring(F.col("line"), F.instr(F.col("line"), marker) + len(marker), F.length("line"))
    doc = J.parse_document(text)
    ok = doc.isNotNull() & J.is_object(doc)

    def get(path: str, t: str):
        return F.when(ok, J.get(doc, path, t))

    return src.select(
        "offset",
        "app_id",
        "instance_index",
        "received_at",
        get("$.timestamp", "string").try_cast("timestamp").alias("ts"),
        get("$.runtime_version", "string").alias("runtime_version"),
        get("$.health.health", "int").alias("health"),
        get("$.health.diagnosis", "string").alias("diagnosis"),
        get("$.critical_logs_count", "int").alias("critical_logs_count"),
        get("$.jvm.errors", "double").alias("jvm_errors"),
        get("$.jvm.ooms", "double").alias("jvm_ooms"),
        F.when(~ok, F.lit(BAD_JSON)).alias("error"),
    )
