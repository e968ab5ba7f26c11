"""StatsD rollups and latency summaries.

Percentiles are nearest-rank: the smallest value with at least p% of the
values at or below it. Within a short window this is Spark's ``percentile_disc``, which
keeps a map of all values of a group. Over a whole period a group can have any number
of distinct values, so there the values are counted by range first, and only the range
that holds the rank is looked into (``with_percentile``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timebuckets import bucket_start


def nearest_rank(column: str, p: float) -> Column:
    """Exact nearest-rank percentile of a column, as an aggregate expression."""
    return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY {column})")


def _tags_key(tags: Column) -> Column:
    # Maps are not comparable; a sorted entry list identifies the tag set.
    return F.array_sort(F.map_entries(tags))


def statsd_rollup(events: DataFrame, window: str = "10 seconds") -> DataFrame:
    """Aligned tumbling aggregation per series and window, by kind.

    counter: sum of value / sample rate; gauge: last value by seq; set:
    distinct members; timing: count, mean, min, max and nearest-rank p90.
    A group is of one kind, and only that kind's statistics take in its values:
    the others stay empty, so that little of them is kept or shuffled.
    """
    ok = events.filter(F.col("error").isNull()).select(
        "app_id",
        "instance_index",
        "name",
        "kind",
        _tags_key(F.col("tags")).alias("_tk"),
        bucket_start(F.col("ts"), window).alias("window_start"),
        "seq",
        "value",
        "member",
        "sample_rate",
    )

    def is_kind(k: str) -> Column:
        return F.col("kind") == k

    def of_kind(k: str, column: str) -> Column:
        return F.when(is_kind(k), F.col(column))

    ok = ok.withColumn("_timing", of_kind("timing", "value"))
    grouped = ok.groupBy("app_id", "instance_index", "name", "kind", "_tk", "window_start").agg(
        F.count("*").alias("count"),
        F.sum(of_kind("counter", "value") / F.coalesce(F.col("sample_rate"), F.lit(1.0))).alias("_csum"),
        F.max_by(of_kind("gauge", "value"), of_kind("gauge", "seq")).alias("_last"),
        F.count_distinct("member").alias("_members"),
        F.avg("_timing").alias("_mean"),
        F.min("_timing").alias("_min"),
        F.max("_timing").alias("_max"),
        nearest_rank("_timing", 0.9).alias("_p90"),
    )
    timing = is_kind("timing")
    return grouped.select(
        "app_id",
        "instance_index",
        "name",
        "kind",
        F.map_from_entries("_tk").alias("tags"),
        "window_start",
        "count",
        F.when(is_kind("counter"), F.col("_csum"))
        .when(is_kind("gauge"), F.col("_last"))
        .when(is_kind("set"), F.col("_members").cast("double"))
        .alias("value"),
        F.when(timing, F.col("_mean")).alias("mean"),
        F.when(timing, F.col("_min")).alias("min"),
        F.when(timing, F.col("_max")).alias("max"),
        F.when(timing, F.col("_p90")).alias("p90"),
    )


def value_range(value: Column) -> Column:
    """The number of the range that a value falls in; greater values never fall in lower ranges.

    Ranges are about 0.4% of the value wide, and 1/256 for values near 0, so all
    doubles together have fewer than 400,000 of them.
    """
    return F.rint(F.signum(value) * F.log1p(F.abs(value)) * 256)


def with_percentile(rows: DataFrame, keys: list[str], value: str, percent: int, out: str) -> DataFrame:
    """``count``, ``mean``, ``min``, ``max`` and the exact nearest-rank percentile ``out`` per group.

    Equal values are counted before they are shuffled, and spread over tasks by value. Per group, one
    task sorts the counts of its ranges, and then the distinct values of the one range that
    holds the rank; no task keeps all values of a group. Null values do not count; null keys are a group.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_range", value_range(F.col(value)))
    ranges = counted.groupBy(*keys, "_range").agg(
        F.sum("_n").alias("_n"), F.sum(F.col(value) * F.col("_n")).alias("_sum"), F.min(value).alias("_min"), F.max(value).alias("_max"),
    )
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.select(
        *keys, "_range", "_n", F.sum("_n").over(up_to).alias("_up_to"), F.sum("_n").over(group).alias("count"),
        F.sum("_sum").over(group).alias("_sum"), F.min("_min").over(group).alias("min"), F.max("_max").over(group).alias("max"),
    )
    # The rank is the least whole number of values that makes up ``percent`` of the group.
    ranked = ranked.withColumn("_rank", F.ceil(F.col("count") * percent / F.lit(100)))
    held = ranked.where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
    held = held.withColumn("_before", F.col("_up_to") - F.col("_n")).drop("_n", "_up_to")

    same = F.lit(True)
    for key in [*keys, "_range"]:
        same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"h.{key}"))
    inner = counted.alias("v").join(held.alias("h"), same).select("h.*", F.col(f"v.{value}").alias("_value"), "v._n")
    up_to = group.orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = inner.withColumn("_up_to", F.col("_before") + F.sum("_n").over(up_to))
    found = inner.where((F.col("_up_to") >= F.col("_rank")) & (F.col("_up_to") - F.col("_n") < F.col("_rank")))
    return found.select(*keys, "count", (F.col("_sum") / F.col("count")).alias("mean"), "min", "max", F.col("_value").alias(out))


def timing_summary(events: DataFrame) -> DataFrame:
    """Latency per app, timer name and tags over the whole period (exact)."""
    timings = events.filter(F.col("error").isNull() & (F.col("kind") == "timing")).select(
        "app_id", "name", _tags_key(F.col("tags")).alias("_tk"), "value"
    )
    grouped = with_percentile(timings, ["app_id", "name", "_tk"], "value", 90, "p90")
    return grouped.select("app_id", "name", F.map_from_entries("_tk").alias("tags"), "count", "mean", "min", "max", "p90")


def timing_percentiles_approx(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90, p99 per app and timer name from a mergeable quantile sketch.

    The sketch's rank error is at most count / accuracy, which keeps groups
    of up to ``accuracy`` values exact and bounds memory per group.
    """
    timings = events.filter(F.col("error").isNull() & (F.col("kind") == "timing"))
    grouped = timings.groupBy("app_id", "name").agg(
        F.count("*").alias("count"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return grouped.select(
        "app_id", "name", "count", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")
    )
