"""Metric point operators: name filters, tag filters, projection, routing,
the metric tree, latest values, enrichment, JMX aliases and rollups.

Every operator is a plain function from DataFrames to a DataFrame made of
built-in column expressions, so filters stay inside whole-stage code
generation and none of them shuffles except the aggregations.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.maps import empty_map, prefer
from fleetlens.functions.tags import strict_tags
from fleetlens.functions.timebuckets import bucket_start

# ---------------------------------------------------------------------------
# Prefix rules (accept before deny, first match decides, unmatched passes)
# ---------------------------------------------------------------------------

# Name prefixes denied by the standard preset: pool, buffer and per-request
# timer families that are too fine-grained to publish.
STANDARD_DENY = (
    "commons.pool",
    "jvm.buffer",
    "mx.microflow",
    "mx.activity",
    "mx.soap",
    "mx.odata",
    "mx.rest",
    "mx.client",
)

PRESETS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "standard": ((), STANDARD_DENY),
    "login": (("mx.runtime.user.login",), ("",)),
    "free": (("mx.runtime.stats.sessions", "mx.runtime.user.login"), ("",)),
}

# Database metrics are named by these prefixes and skip the name rules.
DATABASE_PREFIXES = ("postgresql", "mx_database")


@dataclass(frozen=True)
class PrefixRules:
    accept: tuple[str, ...] = ()
    deny: tuple[str, ...] = ()
    deny_all: bool = False


def preset_rules(name: str) -> PrefixRules:
    accept, deny = PRESETS[name]
    return PrefixRules(accept=accept, deny=deny)


def parse_prefix_list(text: str | None) -> tuple[str, ...] | None:
    """'a, b,' -> ('a', 'b'); '' -> ('',); 'a,,b' keeps the empty prefix; None -> None."""
    if text is None:
        return None
    compact = text.replace(" ", "").strip(",")
    return tuple(compact.split(","))


def allow_deny_rules(allow: str | None, deny: str | None, deny_all: bool = False) -> PrefixRules:
    """Prefix rules from user allow and deny lists and the deny-all switch.

    An allow list alone denies everything else; deny_all beats both lists.
    """
    if deny_all:
        return PrefixRules(accept=(), deny=("",), deny_all=True)
    accept = parse_prefix_list(allow)
    denied = parse_prefix_list(deny)
    if accept is not None and denied is None:
        denied = ("",)
    return PrefixRules(accept=accept or (), deny=denied or ())


def is_database_metric(name: Column) -> Column:
    cond = F.lit(False)
    for p in DATABASE_PREFIXES:
        cond = cond | name.startswith(p)
    return F.coalesce(cond, F.lit(False))


def prefix_decision(name: Column, rules: PrefixRules) -> Column:
    """Boolean column: True to keep. Built as one CASE chain, in rule order."""
    chain = None
    for keep, prefixes in ((True, rules.accept), (False, rules.deny)):
        for p in prefixes:
            cond = name.startswith(p) if p else F.lit(True)
            chain = F.when(cond, F.lit(keep)) if chain is None else chain.when(cond, F.lit(keep))
    decided = F.lit(True) if chain is None else chain.otherwise(F.lit(True))
    db = is_database_metric(name)
    db_rule = F.lit(not rules.deny_all)
    return F.when(db, db_rule).otherwise(decided)


def filter_prefixes(points: DataFrame, rules: PrefixRules | str = "standard", name_col: str = "name") -> DataFrame:
    """Keep or drop points by ordered accept and deny rules on dotted name prefixes."""
    if isinstance(rules, str):
        rules = preset_rules(rules)
    return points.filter(prefix_decision(F.col(name_col), rules))


def filter_allow_deny(
    points: DataFrame, allow: str | None, deny: str | None, deny_all: bool = False, name_col: str = "name"
) -> DataFrame:
    return filter_prefixes(points, allow_deny_rules(allow, deny, deny_all), name_col=name_col)


# ---------------------------------------------------------------------------
# Tag and name filters, projection, name normalization
# ---------------------------------------------------------------------------


def tag_match(tags: Column, wanted: Mapping[str, Sequence[str]]) -> Column:
    """True when some listed tag is present with one of its listed values."""
    cond = F.lit(False)
    for key, values in wanted.items():
        cond = cond | F.coalesce(tags.getItem(key).isin(list(values)), F.lit(False))
    return cond


def filter_tags(
    points: DataFrame,
    keep: Mapping[str, Sequence[str]] | None = None,
    drop: Mapping[str, Sequence[str]] | None = None,
    tags_col: str = "tags",
) -> DataFrame:
    tags = F.col(tags_col)
    cond = F.lit(True)
    if keep:
        cond = cond & tag_match(tags, keep)
    if drop:
        cond = cond & ~tag_match(tags, drop)
    return points.filter(cond)


def normalize_names(points: DataFrame, name_col: str = "name") -> DataFrame:
    """Dotted names to underscored names; idempotent."""
    return points.withColumn(name_col, F.translate(F.col(name_col), ".", "_"))


def filter_names(
    points: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None, name_col: str = "name"
) -> DataFrame:
    name = F.col(name_col)
    cond = F.lit(True)
    if keep:
        cond = cond & F.coalesce(name.isin(list(keep)), F.lit(False))
    if drop:
        cond = cond & ~F.coalesce(name.isin(list(drop)), F.lit(False))
    return points.filter(cond)


def project_tags(tags: Column, keep_tags: Sequence[str] | None = None, drop_tags: Sequence[str] | None = None) -> Column:
    out = tags
    if keep_tags is not None:
        keep_arr = F.array(*[F.lit(k) for k in keep_tags]) if keep_tags else F.array().cast("array<string>")
        out = F.map_filter(out, lambda k, v: F.array_contains(keep_arr, k))
    if drop_tags:
        drop_arr = F.array(*[F.lit(k) for k in drop_tags])
        out = F.map_filter(out, lambda k, v: ~F.array_contains(drop_arr, k))
    return out


def project_point(
    samples: DataFrame,
    keep_tags: Sequence[str] | None = None,
    drop_tags: Sequence[str] | None = None,
    drop_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Remove tags or fields and keep every point (rows of dropped fields go)."""
    out = samples.withColumn("tags", project_tags(F.col("tags"), keep_tags, drop_tags))
    if drop_fields:
        out = out.filter(~F.coalesce(F.col("field").isin(list(drop_fields)), F.lit(False)))
    return out


# ---------------------------------------------------------------------------
# Routing: one scan, each point copied to every route it matches
# ---------------------------------------------------------------------------


def is_marked(tags: Column) -> Column:
    return F.coalesce(tags.getItem("micrometer_metrics") == "true", F.lit(False)) | F.coalesce(
        tags.getItem("internal_metrics") == "true", F.lit(False)
    )


LOGIN_METRIC = "mx_runtime_user_login"
LOGIN_TAGS = ("anonymous_upgrade", "user", "app_name", "instance_index")


def default_routes(tags: Column, name: Column, app_id: Column, instance_index: Column) -> list[tuple[str, Column, Column]]:
    """(route, selects, projected tags) for the standard set of outputs.

    Names are underscored. Selection reads the tags before projection.
    """
    marked = is_marked(tags)
    micrometer = F.coalesce(tags.getItem("micrometer_metrics") == "true", F.lit(False))
    is_login = F.coalesce(name == LOGIN_METRIC, F.lit(False))
    added = F.create_map(
        F.lit("app"), app_id, F.lit("instance_index"), instance_index.cast("string")
    )
    added = F.map_filter(added, lambda k, v: v.isNotNull())
    hostless = project_tags(tags, drop_tags=["host"])
    kpi = F.coalesce(tags.getItem("KPI") == "true", F.lit(False))
    return [
        ("apm", ~marked, tags),
        ("tree", ~marked, tags),
        ("apm_dimensions", ~marked, prefer(tags, added)),
        ("apm_hostless", ~marked, hostless),
        ("custom", ~marked & kpi, tags),
        ("trends", marked & ~is_login, hostless),
        ("file", marked & ~is_login, hostless),
        ("logins", micrometer & is_login, project_tags(tags, keep_tags=list(LOGIN_TAGS))),
    ]


def route_metrics(samples: DataFrame, routes: list[tuple[str, Column, Column]] | None = None) -> DataFrame:
    """Copy each row to every matching route, with that route's tag projection.

    Expressed as an array of conditional structs exploded in place: one scan,
    no shuffle, no union of eight scans.
    """
    if routes is None:
        routes = default_routes(F.col("tags"), F.col("name"), F.col("app_id"), F.col("instance_index"))
    candidates = F.array(
        *[
            F.when(cond, F.struct(F.lit(route).alias("route"), tags.alias("tags")))
            for route, cond, tags in routes
        ]
    )
    others = [c for c in samples.columns if c != "tags"]
    exploded = samples.select(*others, F.explode(F.filter(candidates, lambda r: r.isNotNull())).alias("r"))
    return exploded.select(F.col("r.route").alias("route"), *others, F.col("r.tags").alias("tags"))


# ---------------------------------------------------------------------------
# Metric tree and latest values
# ---------------------------------------------------------------------------

# Root segments of every path in the metric tree.
TREE_ROOT = ("Custom Metrics", "Mx Runtime Statistics")
TREE_AGGREGATOR = "OBSERVATION"


def tree_path(name: Column, field: Column, tags: Column, root: Sequence[str] = TREE_ROOT) -> Column:
    """Path joined with '|': root, metric (name or name_field), then area, id,
    Database '<db>', activity, microflow when present and non-empty."""
    metric = F.when(field == "value", name).otherwise(F.concat(name, F.lit("_"), field))

    def tag(k: str) -> Column:
        return F.nullif(tags.getItem(k), F.lit(""))

    db = tag("db")
    return F.concat_ws(
        "|",
        *[F.lit(r) for r in root],
        metric,
        tag("area"),
        tag("id"),
        F.when(db.isNotNull(), F.concat(F.lit("Database '"), db, F.lit("'"))),
        tag("activity"),
        tag("microflow"),
    )


def flatten_metric_tree(samples: DataFrame, root: Sequence[str] = TREE_ROOT) -> DataFrame:
    return samples.select(
        "*",
        tree_path(F.col("name"), F.col("field"), F.col("tags"), root).alias("path"),
        F.lit(TREE_AGGREGATOR).alias("aggregator"),
    )


def arrival_order(ts: str = "ts", received_at: str = "received_at", batch_id: str = "batch_id", pos: str = "pos") -> Column:
    """Sort key, smallest first: newest ts, then earliest arrival.

    A NULL ts sorts last (oldest).
    """
    newest = F.coalesce(-F.unix_micros(F.col(ts)), F.lit(2**62))
    return F.struct(
        newest.alias("k0"),
        F.unix_micros(F.col(received_at)).alias("k1"),
        F.col(batch_id).alias("k2"),
        F.col(pos).alias("k3"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Column | None = None) -> DataFrame:
    """Newest value per key; among equal times the first arrival wins.

    One hash-partitioned aggregate with map-side partial aggregation, so a hot
    key is combined before the shuffle.
    """
    if order is None:
        order = arrival_order()
    payload = F.struct(*[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.min_by(payload, order).alias("_w"))
    return agg.select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


# ---------------------------------------------------------------------------
# Enrichment with the app dimension
# ---------------------------------------------------------------------------


def host_label(uri: Column) -> Column:
    return F.substring_index(uri, ".", 1)


def app_metric_tags(apps: DataFrame) -> DataFrame:
    """app_id -> tags added to metric points: app_name, and the strict user tags.

    The app dimension is small; Spark's size-checked broadcast (autoBroadcast
    threshold, and AQE at run time) picks a broadcast join when it fits and a
    shuffle join when it does not.
    """
    return apps.select(
        "app_id",
        host_label(F.col("uri")).alias("app_name"),
        strict_tags(F.col("tags_json")).alias("user_tags"),
    )


def enrich_metrics(samples: DataFrame, apps: DataFrame) -> DataFrame:
    """Add app_name, instance_index and user tags; point tags win, then user tags."""
    dims = app_metric_tags(apps)
    joined = samples.join(dims, "app_id", "left")
    base = F.map_filter(
        F.create_map(
            F.lit("app_name"), F.col("app_name"), F.lit("instance_index"), F.col("instance_index").cast("string")
        ),
        lambda k, v: v.isNotNull(),
    )
    added = F.when(F.col("user_tags").isNull(), empty_map()).otherwise(prefer(F.col("user_tags"), base))
    return joined.withColumn("tags", prefer(F.col("tags"), added)).drop("app_name", "user_tags")


# ---------------------------------------------------------------------------
# JMX bean aliases
# ---------------------------------------------------------------------------


def _snake(attr: str) -> str:
    out = []
    for i, ch in enumerate(attr):
        if ch.isupper() and i > 0:
            out.append("_")
        out.append(ch.lower())
    return "".join(out)


# JMX attributes published as metrics: (bean, attribute, kind). The metric
# name is 'mx.app.' plus the attribute in snake case.
BEAN_ATTRIBUTES = (
    ("com.example:type=SessionInformation", "NamedUsers", "gauge"),
    ("com.example:type=SessionInformation", "NamedUserSessions", "gauge"),
    ("com.example:type=SessionInformation", "AnonymousSessions", "gauge"),
    ("com.example:type=Statistics,name=DataStorage", "Selects", "counter"),
    ("com.example:type=Statistics,name=DataStorage", "Updates", "counter"),
    ("com.example:type=Statistics,name=DataStorage", "Inserts", "counter"),
    ("com.example:type=Statistics,name=DataStorage", "Deletes", "counter"),
    ("com.example:type=Statistics,name=DataStorage", "Transactions", "counter"),
    ("com.example:type=General", "Entities", "gauge"),
    ("com.example:type=JettyThreadPool", "Threads", "gauge"),
    ("com.example:type=JettyThreadPool", "MaxThreads", "gauge"),
    ("com.example:type=JettyThreadPool", "IdleThreads", "gauge"),
    ("com.example:type=JettyThreadPool", "QueueSize", "gauge"),
)


def default_bean_catalog(extra: Iterable[tuple[str, str, str, str]] = ()) -> list[tuple[str, str, str, str]]:
    """Rows (bean, attribute, metric, kind); callers may add rows."""
    rows = [(b, a, "mx.app." + _snake(a), k) for b, a, k in BEAN_ATTRIBUTES]
    rows.extend(extra)
    return rows


def alias_bean_metrics(samples: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep readings of listed bean attributes and name them as gauges or counters.

    The catalog is a small dimension; Spark's size-checked broadcast picks the
    join strategy.
    """
    readings = samples.filter((F.col("name") == "jmx") & (F.col("field") == "value")).select(
        "batch_id",
        "pos",
        "app_id",
        "instance_index",
        "ts",
        F.col("tags").getItem("bean").alias("bean"),
        F.col("tags").getItem("attribute").alias("attribute"),
        "value",
    )
    return readings.join(catalog, ["bean", "attribute"], "inner").select(
        "batch_id", "pos", "app_id", "instance_index", "ts", "metric", "kind", "value"
    )


# ---------------------------------------------------------------------------
# Rollups over points
# ---------------------------------------------------------------------------

DELTA_FIELDS = ("count", "sum")
LOGIN_DOTTED = "mx.runtime.user.login"


def resample_metrics(samples: DataFrame, step: str = "10 seconds", login_step: str = "1 minute") -> DataFrame:
    """One value per series and step: deltas summed, gauges by newest value.

    The login metric uses a longer step. Series: app_id, instance_index, name,
    tags, field. Needs received_at for the arrival tie-break.
    """
    numeric = samples.filter(F.col("value").isNotNull())
    is_login = F.coalesce(F.col("name") == LOGIN_DOTTED, F.lit(False))
    win = F.when(is_login, bucket_start(F.col("ts"), login_step)).otherwise(bucket_start(F.col("ts"), step))
    keyed = numeric.withColumn("window_start", win).withColumn(
        "_tags_key", F.array_sort(F.map_entries(F.col("tags")))
    )
    is_delta = F.col("field").isin(list(DELTA_FIELDS))
    grouped = keyed.groupBy("app_id", "instance_index", "name", "_tags_key", "field", "window_start").agg(
        F.sum("value").alias("_sum"),
        F.min_by(F.col("value"), arrival_order()).alias("_last"),
    )
    return grouped.select(
        "app_id",
        "instance_index",
        "name",
        F.map_from_entries("_tags_key").alias("tags"),
        "field",
        "window_start",
        F.when(is_delta, F.col("_sum")).otherwise(F.col("_last")).alias("value"),
    )


# ---------------------------------------------------------------------------
# One table of points from several inputs
# ---------------------------------------------------------------------------

ROLLUP_STATISTICS = ("count", "value", "mean", "min", "max", "p90")
MERGED_COLUMNS = ("origin", "app_id", "instance_index", "ts", "name", "tags", "field", "value", "value_text")


def rollup_points(rollup: DataFrame) -> DataFrame:
    """StatsD rollup rows as points: one row per non-null statistic, field named after it."""
    stats = F.array(
        *[F.struct(F.lit(s).alias("field"), F.col(s).cast("double").alias("value")) for s in ROLLUP_STATISTICS]
    )
    return rollup.select(
        F.lit("statsd").alias("origin"),
        "app_id",
        "instance_index",
        F.col("window_start").alias("ts"),
        "name",
        "tags",
        F.inline(F.filter(stats, lambda s: s.getField("value").isNotNull())),
    ).withColumn("value_text", F.lit(None).cast("string"))


def merge_metric_streams(envelope_points: DataFrame, rollup: DataFrame) -> DataFrame:
    """Union of envelope points (origin already set) and StatsD rollup points, nothing removed.

    Each point's tags gain ``origin`` only when they lack that key.
    """
    merged = envelope_points.select(*MERGED_COLUMNS).unionByName(rollup_points(rollup).select(*MERGED_COLUMNS))
    origin_tag = F.create_map(F.lit("origin"), F.col("origin"))
    return merged.withColumn("tags", prefer(F.coalesce(F.col("tags"), empty_map()), origin_tag))
