"""Line protocol round trip, JSON envelopes and delivery with fallback."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F

from fleetlens.operators import protocol as P
from fleetlens.operators import snapshots as SN
from fleetlens.plans import exports, metrics, snapshots

SOURCE_KEYS = ("app_id", "instance_index")


def _without(df, keys):
    return df.withColumn("tags", F.array_sort(F.map_entries(F.map_filter("tags", lambda k, v: ~k.isin(*keys)))))


def test_line_protocol_round_trip(spark, sf001):
    back = _without(exports.line_protocol_roundtrip(spark, sf001), SOURCE_KEYS)
    ingest = metrics.metric_ingest(spark, sf001).withColumn("tags", F.map_filter("tags", lambda k, v: v != ""))
    ingest = _without(ingest, SOURCE_KEYS).select(*back.columns)
    a = {tuple(map(str, r)) for r in back.collect()}
    b = {tuple(map(str, r)) for r in ingest.collect()}
    assert a == b and back.count() == ingest.count()


def test_line_protocol_escapes(spark):
    df = spark.createDataFrame(
        [("m,x y", {"a b": "c=d", "e": ""}, 1_000_000)], "name string, tags map<string,string>, n bigint"
    ).select(
        "name",
        "tags",
        F.from_json(F.lit('{"i": 5, "f": 1.5, "s": "q\\"t\\\\"}'), "map<string,variant>").alias("fields"),
        F.timestamp_seconds(F.col("n")).alias("ts"),
    )
    line = df.select(P.line_protocol(df).alias("line")).first().line
    assert line == 'm\\,x\\ y,a\\ b=c\\=d f=1.5,i=5i,s="q\\"t\\\\" 1000000000000000'
    back = {r.field: (r.value, r.value_text) for r in P.read_line_protocol(spark.createDataFrame([(line,)], "line string")).collect()}
    assert back == {"f": (1.5, None), "i": (5.0, None), "s": (None, 'q"t\\')}


def test_envelopes_hold_each_point_once(spark, sf001):
    env = exports.metric_json_batches(spark, sf001, max_points=7)
    rows = env.collect()
    assert all(1 <= r.n_points <= 7 for r in rows)
    assert sum(r.n_points for r in rows) == len({(r.batch_id, r.pos) for r in metrics.metric_ingest(spark, sf001).collect()})
    assert all(len(json.loads(r.body)["metrics"]) == r.n_points for r in rows)


def test_failed_deliveries_keep_their_document(spark):
    docs = spark.createDataFrame(
        [(i, "a", 0, None, json.dumps({"n": i})) for i in range(6)],
        "poll_id bigint, app_id string, instance_index int, ts timestamp, document string",
    ).repartition(2)

    def flaky(batch: pd.DataFrame) -> pd.Series:
        return batch["poll_id"].map(lambda p: 200 if p % 2 == 0 else 503)

    got = {r.poll_id: (r.delivered, r.status, r.document) for r in SN.deliver_with_fallback(docs, flaky).collect()}
    assert got[0] == (True, 200, None)
    assert got[1] == (False, 503, '{"n": 1}')

    def broken(batch: pd.DataFrame) -> pd.Series:
        raise ConnectionError("collector down")

    failed = SN.deliver_with_fallback(docs, broken).collect()
    assert all(not r.delivered and "collector down" in r.error and r.document for r in failed)


def test_reading_a_stored_delivery_sends_nothing_again(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    docs = spark.createDataFrame(
        [(i, "a", 0, None, json.dumps({"n": i})) for i in range(6)],
        "poll_id bigint, app_id string, instance_index int, ts timestamp, document string",
    ).repartition(2)

    def send(batch: pd.DataFrame) -> pd.Series:
        for poll in batch["poll_id"]:
            with open(calls / str(poll), "a") as sent:
                sent.write("x")
        return batch["poll_id"].map(lambda p: 503 if p % 3 == 0 else 200)

    stored = SN.stored_deliveries(SN.deliver_with_fallback(docs, send), str(tmp_path / "outcome"))
    assert stored.count() == 6
    assert {r.poll_id: (r.status, r.document) for r in stored.where("NOT delivered").collect()} == {0: (503, '{"n": 0}'), 3: (503, '{"n": 3}')}
    assert {r.poll_id for r in stored.where("delivered").collect()} == {1, 2, 4, 5}
    assert {p.name: p.read_text() for p in calls.iterdir()} == {str(i): "x" for i in range(6)}

    again = SN.deliver_with_fallback(SN.failed_documents(stored), lambda batch: batch["poll_id"] * 0 + 200)
    assert {(r.poll_id, r.delivered) for r in again.collect()} == {(0, True), (3, True)}


def test_the_folder_is_the_collector_without_a_sender(spark, odd, tmp_path):
    stored = snapshots.deliver_with_fallback(spark, odd, str(tmp_path / "outcome"))
    sent = {r.poll_id: r.document for r in stored.collect()}
    assert sent and sent == {r.poll_id: r.document for r in snapshots.instance_snapshots(spark, odd).collect()}


def test_double_text_matches_common_rendering(spark):
    values = [0.5, 7e-4, -7e-4, 1e-4, 1.5e-5, 1e-3, 1e7, 1.2345e7, 12345678.9, 9.99e15, 1e16, 1.2345e20, -3.5e-10, 123.456, 2.5e-200]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(P.double_text(df.v).alias("t")).collect()]
    assert got == [repr(v) for v in values]


def test_backslashes_and_missing_times_come_back(spark):
    tags = {"path": "C:\\dir\\x", "two": "a\\\\b c=d", "e": "x\\=y"}
    df = spark.createDataFrame([("m\\x\\=y,z", tags, 1), ("n", {"k": "v"}, None)], "name string, tags map<string,string>, n bigint").select(
        "name", "tags", F.from_json(F.lit('{"f": 1.5, "s": "q\\\\u005c d"}'), "map<string,variant>").alias("fields"), F.timestamp_seconds("n").alias("ts")
    )
    back = P.read_line_protocol(df.select(P.line_protocol(df).alias("line"))).collect()
    assert {(r.name, tuple(sorted(r.tags.items())), r.field, r.ts is None) for r in back} == {
        (name, tuple(sorted(t.items())), field, gone) for name, t, gone in (("m\\x\\=y,z", tags, False), ("n", {"k": "v"}, True)) for field in "fs"
    }


def test_odd_lines_are_read_or_skipped(spark):
    # Lines made up for the test: those without fields give no rows, a missing time stays empty.
    lines = [None, "", " ", "nonsense", "m 5", "m  5", 'm a="open 5', "m a=1", "m a=1,a=2 7000", 'm,k=v,k=w,=z,q= a=1i,b="x y" 7000']
    df = spark.createDataFrame(list(enumerate(lines)), "n int, line string").withColumn("source", F.lit("s"))
    back = P.read_line_protocol(df, {"k": F.col("source")})
    got = sorted((r.n, r.name, tuple(sorted(r.tags.items())), r.field, r.value, r.value_text, r.ts is None) for r in back.collect())
    one, more = (("k", "s"),), (("", "z"), ("k", "s"), ("q", ""))
    assert got == [
        (7, "m", one, "a", 1.0, None, True), (8, "m", one, "a", 1.0, None, False), (8, "m", one, "a", 2.0, None, False),
        (9, "m", more, "a", 1.0, None, False), (9, "m", more, "b", None, "x y", False),
    ]


def test_round_trip_writes_each_line_once(spark, sf001):
    plan = exports.line_protocol_roundtrip(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    steps = [step.strip(" :+-") for step in plan.splitlines()]
    # A filter that takes a line apart would have to write the line first, and the next step writes it again.
    assert not [step for step in steps if step.startswith("Filter") and "regexp_extract" in step]
    # Tags are put together below the step that makes a row of each field.
    fields = next(i for i, step in enumerate(steps) if step.startswith("Generate explode"))
    assert not any("aggregate(" in step for step in steps[:fields]) and any("aggregate(" in step for step in steps[fields:])
