"""Metric envelopes: parsing, prefix rules, tree paths, latest value and routes."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetlens.operators import metrics as M
from fleetlens.sources import metrics as S

BATCH_SCHEMA = "batch_id bigint, app_id string, instance_index int, received_at timestamp, body string"


def _batches(spark, bodies):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    return spark.createDataFrame(
        [(i, "a", 0, t0 + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)], BATCH_SCHEMA
    )


def test_envelopes_quarantine_bad_batches_and_points(spark):
    good = {"metrics": [
        {"name": "m", "tags": {"host": "h"}, "fields": {"value": 12345678901234, "f": 0.5, "s": "Up "}, "timestamp": 100},
        {"name": "nofields", "tags": {}, "timestamp": 100},
    ]}
    bodies = [json.dumps(good), "not json", json.dumps({"other": []}), json.dumps({"metrics": []})]
    points = S.parse_envelopes(_batches(spark, bodies))
    rejects = {(r.batch_id, r.error) for r in S.rejected_records(points).collect()}
    assert rejects == {(0, "no_fields"), (1, "bad_envelope"), (2, "bad_envelope")}
    samples = {r.field: (r.value, r.value_text) for r in S.point_samples(points).collect()}
    assert samples == {"value": (12345678901234.0, None), "f": (0.5, None), "s": (None, "Up ")}


def test_prefix_presets_and_database_metrics(spark):
    names = ["jvm.buffer.x", "jvm.memory", "mx.runtime.user.login", "mx.runtime.stats.sessions", "postgresql.size", "Jvm.buffer"]
    df = spark.createDataFrame([(n,) for n in names], "name string")

    def kept(rules):
        return sorted(r.name for r in M.filter_prefixes(df, rules).collect())

    assert kept("standard") == ["Jvm.buffer", "jvm.memory", "mx.runtime.stats.sessions", "mx.runtime.user.login", "postgresql.size"]
    assert kept("login") == ["mx.runtime.user.login", "postgresql.size"]
    assert kept("free") == ["mx.runtime.stats.sessions", "mx.runtime.user.login", "postgresql.size"]
    assert kept(M.allow_deny_rules("jvm", None)) == ["jvm.buffer.x", "jvm.memory", "postgresql.size"]
    assert kept(M.allow_deny_rules(" jvm.mem ory ,", "jvm")) == ["Jvm.buffer", "jvm.memory", "mx.runtime.stats.sessions", "mx.runtime.user.login", "postgresql.size"]
    assert kept(M.allow_deny_rules("a,,b", None)) == sorted(names)  # the empty prefix accepts all
    assert kept(M.allow_deny_rules("jvm", None, deny_all=True)) == []


def test_tree_path_and_latest_tie_goes_to_first_arrival(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 2, 0, 0, 10)
    rows = [
        (1, 0, t, t, "test_name", {"host": "h", "db": "test_db"}, "value", 1.0),
        (2, 0, t, t, "test_name", {"host": "other", "db": "test_db"}, "value", 2.0),
        (0, 5, t, t + dt.timedelta(seconds=1), "test_name", {"db": "test_db"}, "value", 3.0),
    ]
    df = spark.createDataFrame(
        rows, "batch_id bigint, pos int, ts timestamp, received_at timestamp, name string, tags map<string,string>, field string, value double"
    )
    tree = M.flatten_metric_tree(df)
    paths = {r.path for r in tree.collect()}
    assert paths == {"Custom Metrics|Mx Runtime Statistics|test_name|Database 'test_db'"}
    latest = M.latest_per_key(tree, ["path"], ["value"]).collect()
    assert [r.value for r in latest] == [1.0]


def test_routes_copy_points_with_projection(spark):
    rows = [
        (0, 0, "a", 1, "mx_runtime_user_login", {"micrometer_metrics": "true", "user": "u", "host": "h", "x": "y"}, "count", 1.0, None),
        (0, 1, "a", 1, "jvm_memory", {"host": "h", "KPI": "true"}, "value", 2.0, None),
        (0, 2, "a", 1, "jvm_memory", {"internal_metrics": "true", "host": "h"}, "value", 3.0, None),
    ]
    df = spark.createDataFrame(
        rows, "batch_id bigint, pos int, app_id string, instance_index int, name string, tags map<string,string>, field string, value double, value_text string"
    )
    routed = {(r.pos, r.route): dict(r.tags) for r in M.route_metrics(df).collect()}
    assert routed[(0, "logins")] == {"user": "u"}
    assert (0, "trends") not in routed
    assert set(k[1] for k in routed if k[0] == 1) == {"apm", "tree", "apm_dimensions", "apm_hostless", "custom"}
    assert routed[(1, "apm_dimensions")] == {"host": "h", "KPI": "true", "app": "a", "instance_index": "1"}
    assert "host" not in routed[(1, "apm_hostless")]
    assert set(k[1] for k in routed if k[0] == 2) == {"trends", "file"}
    assert routed[(2, "trends")] == {"internal_metrics": "true"}
