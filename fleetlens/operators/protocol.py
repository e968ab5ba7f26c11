"""Metric points as JSON envelopes and as Influx line protocol.

Both encoders are column expressions over accepted points (one row per
point: name, tags, fields as map<string,variant>, ts), so they run inside
whole-stage code generation next to the scan. The line-protocol reader
splits on unescaped separators with escape-aware regular expressions; the
quantifiers are possessive so that long lines cannot exhaust the regex
engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import json as J
from fleetlens.functions.maps import last_wins_map, prefer
from fleetlens.functions.timebuckets import bucket_start

ENVELOPE_POINTS = 1000
FLUSH_WINDOW = "10 seconds"


def ts_nanos(ts: Column) -> Column:
    return F.unix_micros(ts) * F.lit(1000)


def metric_envelopes(points: DataFrame, max_points: int = ENVELOPE_POINTS, window: str = FLUSH_WINDOW) -> DataFrame:
    """Envelopes of at most ``max_points`` points per instance and flush window of received_at.

    Points are numbered within their instance and window by ts, batch_id and
    pos; envelope ``e`` holds numbers ``max_points*e`` to ``max_points*(e+1)-1``.
    Every group collected into one row is bounded by ``max_points``.
    """
    keyed = points.withColumn("window_start", bucket_start(F.col("received_at"), window))
    w = Window.partitionBy("app_id", "instance_index", "window_start").orderBy("ts", "batch_id", "pos")
    numbered = keyed.withColumn("_n", F.row_number().over(w) - 1).withColumn(
        "envelope_no", F.floor(F.col("_n") / max_points).cast("int")
    )
    element = F.struct(
        F.col("_n"),
        F.struct(
            F.col("name"),
            F.col("tags"),
            F.col("fields"),
            ts_nanos(F.col("ts")).alias("timestamp"),
        ).alias("point"),
    )
    grouped = numbered.groupBy("app_id", "instance_index", "window_start", "envelope_no").agg(
        F.array_sort(
            F.collect_list(element),
            lambda a, b: F.signum(a.getField("_n") - b.getField("_n")).cast("int"),
        ).alias("_pts")
    )
    return grouped.select(
        "app_id",
        "instance_index",
        "window_start",
        "envelope_no",
        F.size("_pts").alias("n_points"),
        F.to_json(F.struct(F.transform("_pts", lambda e: e.getField("point")).alias("metrics"))).alias("body"),
    )


def double_text(d: Column) -> Column:
    """The shortest text of a double, plain between 1e-4 and 1e16, else like '1.5e-05'.

    Spark's cast prints the same shortest digits but switches to exponent
    notation outside [1e-3, 1e7); this rewrites those cases from the digits
    and the exponent, so values print as common JSON and SQL tools print them.
    """
    t = d.cast("string")
    sci = t.contains("E")
    neg = t.startswith("-")
    mantissa = F.regexp_extract(t, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(t, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.when(n > exp + 1, F.concat(F.substring(digits, F.lit(1), exp + 1), F.lit("."), F.substring(digits, exp + 2, 1 << 20))).otherwise(
        F.concat(digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    )
    tail = F.when(n > 1, F.concat(F.lit("."), F.substring(digits, 2, 1 << 20))).otherwise(F.lit(""))
    magnitude = F.abs(exp).cast("string")
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), magnitude)).otherwise(magnitude),
    )
    scientific = F.concat(F.substring(digits, 1, 1), tail, F.lit("e"), exp_text)
    body = F.when(exp == -4, small).when((exp >= 7) & (exp < 16), whole).otherwise(scientific)
    return F.when(sci, F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)).otherwise(t)


def _escape(text: Column, chars: str) -> Column:
    """Backslash-escape every character of ``chars`` in ``text``."""
    cls = "".join("\\" + c if c in "\\]^-[" else c for c in chars)
    return F.regexp_replace(text, f"([{cls}])", r"\\$1")


def _field_text(key: Column, v: Column) -> Column:
    value = (
        F.when(J.is_integer(v), F.concat(F.variant_get(v, "$", "string"), F.lit("i")))
        .when(J.is_number(v), double_text(F.variant_get(v, "$", "double")))
        .when(
            J.is_string(v),
            F.concat(F.lit('"'), F.regexp_replace(F.variant_get(v, "$", "string"), r'(["\\])', r"\\$1"), F.lit('"')),
        )
        .when(F.schema_of_variant(v) == "BOOLEAN", F.variant_get(v, "$", "string"))
    )
    return F.concat(_escape(key, ", ="), F.lit("="), value)


def line_protocol(points: DataFrame) -> Column:
    """The line-protocol text of each point: name, sorted non-empty tags, sorted fields, ts in ns."""
    tags = F.array_sort(F.map_entries(F.map_filter(F.col("tags"), lambda k, v: (v != "") & v.isNotNull())))
    tag_text = F.array_join(
        F.transform(
            tags,
            lambda e: F.concat(F.lit(","), _escape(e.getField("key"), ", ="), F.lit("="), _escape(e.getField("value"), ", =")),
        ),
        "",
    )
    texts = F.transform(
        F.map_entries(F.col("fields")),
        lambda e: F.struct(e.getField("key").alias("k"), _field_text(e.getField("key"), e.getField("value")).alias("t")),
    )
    field_text = F.array_join(
        F.filter(F.transform(F.array_sort(texts), lambda x: x.getField("t")), lambda s: s.isNotNull()), ","
    )
    return F.concat_ws(
        " ",
        F.concat(_escape(F.col("name"), ", "), tag_text),
        field_text,
        ts_nanos(F.col("ts")).cast("string"),
    )


# A line: series (name and tags) up to the first unescaped space, then the fields (quoted strings may
# hold spaces), then the time in nanoseconds, if there is one. Outside strings, a backslash escapes only
# a comma, a space or an equals sign; before anything else it stands for itself.
_ESCAPED = r"\\[, =]?+"
LINE = rf'(?s)^((?:[^\\ ]++|{_ESCAPED})*+) ((?:[^\\ "]++|{_ESCAPED}|"(?:[^"\\]++|\\.)*+")*+)(?: (-?[0-9]+))?\z'
SERIES_TOKEN = rf"(?s)(?:[^\\,]++|{_ESCAPED})++"
KEY_VALUE = rf"(?s)^((?:[^\\=]++|{_ESCAPED})*+)=(.*)\z"
FIELD_TOKEN = rf'(?s)(?:[^\\,="]++|{_ESCAPED})++=(?:"(?:[^"\\]++|\\.)*+"|[^,]*+)'


def _unescape(text: Column, chars: str = ", =") -> Column:
    return F.regexp_replace(text, rf"\\([{chars}])", "$1")


def read_line_protocol(lines: DataFrame, source_tags: dict[str, Column] | None = None) -> DataFrame:
    """Points from line-protocol text in column ``line``, one row per field.

    Adds ``name``, ``tags`` (source tags beat tags of the same name),
    ``field``, ``value`` (numbers as double), ``value_text`` (strings) and
    ``ts``. A line that does not parse gives no rows.
    """
    line = F.col("line")
    # There is no filter on the parts: it would be moved below them, where the line is made and
    # matched a second time. A line that does not parse has no fields to explode.
    parsed = lines.select(
        "*",
        F.regexp_extract(line, LINE, 1).alias("_series"),
        F.regexp_extract(line, LINE, 2).alias("_fields"),
        F.regexp_extract(line, LINE, 3).alias("_ns"),
    )
    split = parsed.select("*", F.regexp_extract_all(F.col("_series"), F.lit(SERIES_TOKEN), 0).alias("_tokens"))
    tag_entries = F.transform(
        F.slice("_tokens", 2, 1 << 20),
        lambda t: F.named_struct(
            F.lit("key"),
            _unescape(F.regexp_extract(t, KEY_VALUE, 1)),
            F.lit("value"),
            _unescape(F.regexp_extract(t, KEY_VALUE, 2)),
        ),
    )
    tags = last_wins_map(tag_entries)
    if source_tags:
        added = F.create_map(*[x for k, v in source_tags.items() for x in (F.lit(k), v.cast("string"))])
        tags = prefer(added, tags)
    # The tags are read once for each line, before its fields become rows.
    with_series = split.select("*", tags.alias("tags")).select(
        "*",
        _unescape(F.element_at("_tokens", 1), ", ").alias("name"),
        F.timestamp_micros(F.expr("try_cast(_ns as bigint) div 1000")).alias("ts"),
        F.explode(F.regexp_extract_all(F.col("_fields"), F.lit(FIELD_TOKEN), 0)).alias("_ft"),
    )
    raw = F.regexp_extract(F.col("_ft"), KEY_VALUE, 2)
    is_text = raw.startswith('"')
    is_int = raw.rlike(r"^-?[0-9]+i$")
    return with_series.select(
        *[c for c in parsed.columns if not c.startswith("_")],
        "name",
        "tags",
        _unescape(F.regexp_extract(F.col("_ft"), KEY_VALUE, 1)).alias("field"),
        F.when(is_int, F.regexp_replace(raw, "i$", "").try_cast("double"))
        .when(~is_text, raw.try_cast("double"))
        .alias("value"),
        F.when(is_text, F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"$', 1), r'(?s)\\(["\\])', "$1")).alias("value_text"),
        "ts",
    )
