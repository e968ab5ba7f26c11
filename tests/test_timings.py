"""Percentiles of groups that may be large, against sorted lists."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.timings import value_range, with_percentile


@pytest.mark.parametrize("percent", [1, 50, 90, 100])
def test_percentile_equals_a_sorted_list(spark, percent):
    draw = random.Random(3)
    groups = {
        "one": [7.5],
        "equal": [2.0] * 30,
        "ten": [float(i) for i in range(10)],
        "close": [1000 + draw.random() / 1000 for _ in range(700)],
        "wide": [draw.choice((-1, 1)) * 10 ** draw.uniform(-300, 300) for _ in range(500)] + [0.0, math.inf],
        None: [draw.expovariate(0.01) for _ in range(300)],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("ten", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(4)
    got = {r.k: (r["count"], r["min"], r["max"], r.p) for r in with_percentile(df, ["k"], "v", percent, "p").collect()}
    assert got == {
        k: (len(v), min(v), max(v), sorted(v)[-(-len(v) * percent // 100) - 1]) for k, v in groups.items()
    }


def test_greater_values_never_fall_in_lower_ranges(spark):
    draw = random.Random(5)
    values = sorted([draw.uniform(-2, 2) for _ in range(2000)] + [draw.uniform(0, 1e6) for _ in range(2000)] + [-math.inf, math.inf, 0.0])
    ranges = [r.r for r in spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).select(value_range(F.col("v")).alias("r")).collect()]
    assert ranges == sorted(ranges)
