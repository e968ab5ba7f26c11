"""Ordered-series helpers that stay parallel when one series is huge.

A plain ``Window.partitionBy(series).orderBy(ts)`` sends a whole series to
one task; if one instance holds a third of the fleet's rows, that task holds
a third of the table. These helpers cut each series into time buckets (a day
by default), run the window inside each bucket, and stitch bucket borders
with a tiny table of one row per series and bucket. The result equals the
unbucketed window.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timebuckets import bucket_start

DEFAULT_BUCKET = "1 day"


def _bucket(ts: Column, bucket: str) -> Column:
    # NULL times form their own bucket, which sorts first like the rows do.
    return F.coalesce(bucket_start(ts, bucket), F.timestamp_micros(F.lit(-(2**62))))


def with_previous(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    ts_col: str,
    bucket: str = DEFAULT_BUCKET,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value on the previous row of the series.

    ``order`` must start with ``ts_col`` (ascending) so buckets follow the order.
    """
    series = list(series)
    b = df.withColumn("_bkt", _bucket(F.col(ts_col), bucket))
    w = Window.partitionBy(*series, "_bkt").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w))
    for v in values:
        b = b.withColumn(f"_lag_{v}", F.lag(v).over(w))
    order_key = F.struct(*[F.col(c) for c in order])
    last = b.groupBy(*series, "_bkt").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order_key).alias("_last")
    )
    wb = Window.partitionBy(*series).orderBy("_bkt")
    carry = last.select(*series, "_bkt", F.lag("_last").over(wb).alias("_carry"))
    joined = b.join(carry, [*series, "_bkt"], "left")
    out = joined
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_rn") == 1, F.col(f"_carry.{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    return out.drop("_bkt", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def carry_forward(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value: str,
    ts_col: str,
    out_col: str,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the latest non-NULL ``value`` at or before each row of the series."""
    series = list(series)
    b = df.withColumn("_bkt", _bucket(F.col(ts_col), bucket))
    w = (
        Window.partitionBy(*series, "_bkt")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    b = b.withColumn("_within", F.last(value, ignorenulls=True).over(w))
    order_key = F.struct(*[F.col(c) for c in order])
    last = b.filter(F.col(value).isNotNull()).groupBy(*series, "_bkt").agg(
        F.max_by(F.col(value), order_key).alias("_last")
    )
    # One row per series and bucket (small); buckets without a non-NULL value
    # take the latest earlier bucket's value through the ignore-nulls window.
    buckets = b.select(*series, "_bkt").distinct().join(last, [*series, "_bkt"], "left")
    wb = Window.partitionBy(*series).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    bridge = buckets.select(*series, "_bkt", F.last("_last", ignorenulls=True).over(wb).alias("_before"))
    joined = b.join(bridge, [*series, "_bkt"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_within"), F.col("_before"))).drop("_bkt", "_within", "_before")


def running_sum(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value: str,
    ts_col: str,
    out_col: str,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over the series up to and including each row.

    The sum runs inside each bucket, and each bucket adds the totals of the
    series' earlier buckets (a table of one row per series and bucket).
    ``order`` must start with ``ts_col`` (ascending).
    """
    series = list(series)
    b = df.withColumn("_bkt", _bucket(F.col(ts_col), bucket))
    w = Window.partitionBy(*series, "_bkt").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_within", F.sum(value).over(w))
    totals = b.groupBy(*series, "_bkt").agg(F.sum(value).alias("_total"))
    wb = Window.partitionBy(*series).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*series, "_bkt", F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_before"))
    joined = b.join(before, [*series, "_bkt"], "left")
    return joined.withColumn(out_col, F.col("_within") + F.col("_before")).drop("_bkt", "_within", "_before")


def activity_runs(events: DataFrame, keys: list[str], apart: datetime.timedelta, ts: str = "ts", joined_at_limit: bool = True) -> DataFrame:
    """The longest runs of each key's events that follow each other closely: keys, ``first`` and ``last``.

    A run ends where the next event is more than ``apart`` later; without ``joined_at_limit``, also where it
    is just ``apart`` later. Events within one bucket of that width always belong together, so each task
    first reduces its events to two times per key and bucket, and only these are put in order. A key with many events
    is therefore no larger than one with few. Events without a time are left out.
    """
    width = apart // datetime.timedelta(microseconds=1)
    at = F.unix_micros(ts)
    buckets = events.where(F.col(ts).isNotNull()).groupBy(*keys, F.floor(at / F.lit(width)).alias("_bucket")).agg(
        F.min(at).alias("_first"), F.max(at).alias("_last")
    )
    order = Window.partitionBy(*keys).orderBy("_bucket")
    pause = F.col("_first") - F.lag("_last").over(order)
    new = F.coalesce(pause > width if joined_at_limit else pause >= width, F.lit(True))
    numbered = buckets.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.timestamp_micros(F.min("_first")).alias("first"), F.timestamp_micros(F.max("_last")).alias("last")
    ).drop("_run")
