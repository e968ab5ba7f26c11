"""Runtime versions: ordering without padding and support status."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.functions.versions import support_status, version_at_least


def test_support_status_and_ordering(spark):
    texts = ["5.21", "8.24.1", "8.18", "9.24.0", "10.24", "11.2.0 beta", " 9.7.0 ", "9.7", "12.0", "x", None, "99999999999.1"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(support_status(F.col("v")).alias("s"), version_at_least(F.col("v"), (9, 7, 0)).alias("p")).collect()
    assert [r.s for r in got] == [
        "not_implemented",
        "extended",
        "end_of_support",
        "maintained",
        "maintained",
        "maintained",
        "unmaintained",
        "unmaintained",
        "unmaintained",
        "unknown",
        "unknown",
        "unknown",
    ]
    assert [r.p for r in got][6:8] == [True, False]  # 9.7 sorts before 9.7.0
