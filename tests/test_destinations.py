"""Tags of metric points per monitoring service."""

from __future__ import annotations

from fleetlens.operators.destinations import destination_dimension, destination_tags
from fleetlens.plans import metrics
from fleetlens.plans.dimension import instance_labels

APP_SCHEMA = (
    "app_id string, uri string, environment_id string, runtime_version string, model_version string, "
    "tags_json string, overrides map<string,string>"
)


def test_defaults_yield_to_user_tags_and_these_to_the_point(spark):
    apps = spark.createDataFrame(
        [
            ("a", "shop.example.net", "env-1", "9.24", None, '["hostname:", "service:orders", "app:mine", "k:user"]', None),
            ("b", None, None, None, None, None, {"service": "billing"}),
        ],
        APP_SCHEMA,
    )
    points = spark.createDataFrame(
        [
            (1, 0, "m", {"k": "point", "instance_index": "7"}, "a", 2),
            (2, 0, "m", {}, "b", None),
            (3, 1, "n", {"x": ""}, "gone", 0),
        ],
        "batch_id bigint, pos int, name string, tags map<string,string>, app_id string, instance_index int",
    )
    rows = destination_tags(points, destination_dimension(apps, instance_labels(apps))).collect()
    user = {"hostname": "", "service": "orders", "app": "mine", "k": "point", "instance_index": "7"}
    assert {(r.destination, r.batch_id): r.tags for r in rows} == {
        ("newrelic", 1): {**user, "application_name": "shop", "environment_id": "env-1", "runtime_version": "9.24"},
        ("datadog", 1): user,
        ("dynatrace", 1): user,
        ("newrelic", 2): {},
        ("datadog", 2): {"service": "billing"},
        ("dynatrace", 2): {"app": "b"},
        ("newrelic", 3): {"x": "", "instance_index": "0"},
        ("datadog", 3): {"x": ""},
        ("dynatrace", 3): {"x": "", "app": "gone", "instance_index": "0"},
    }


def test_every_routed_point_goes_to_every_service_once(spark, odd):
    rows = metrics.destination_metric_tags(spark, odd).select("destination", "batch_id", "pos").collect()
    routed = metrics.metric_routing(spark, odd).where("route = 'apm'").select("batch_id", "pos").distinct().collect()
    assert len(rows) == len(set(rows)) == 3 * len(routed)
    assert {(r.batch_id, r.pos) for r in rows} == {(r.batch_id, r.pos) for r in routed}
