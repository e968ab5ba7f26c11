"""Tag and name filters, tag projection and name normalization on hand-made points."""

from __future__ import annotations

import pytest

from fleetlens.operators import metrics as M


@pytest.fixture(scope="module")
def points(spark):
    rows = [
        (1, "app.user_login", {"KPI": "true", "host": "a"}, "v"),
        (2, "app.user.login", {"KPI": "True"}, "v"),
        (3, "app_Memory", {"host": "b", "area": "x"}, "low"),
        (4, "app.memory", {}, None),
        (5, None, {"area": "y", "KPI": None}, "v"),
    ]
    return spark.createDataFrame(rows, "id int, name string, tags map<string,string>, field string")


def _ids(df) -> list[int]:
    return sorted(r.id for r in df.collect())


def test_tag_filter_keeps_any_match_and_drops_after(points):
    assert _ids(M.filter_tags(points, keep={"KPI": ["true"]})) == [1]
    assert _ids(M.filter_tags(points, keep={"KPI": ["true"], "area": ["x", "y"]})) == [1, 3, 5]
    assert _ids(M.filter_tags(points, keep={"area": ["x", "y"]}, drop={"host": ["b"]})) == [5]
    assert _ids(M.filter_tags(points, drop={"KPI": ["true"]})) == [2, 3, 4, 5]
    assert _ids(M.filter_tags(points)) == [1, 2, 3, 4, 5]


def test_names_are_underscored_and_matched_whole(points):
    named = M.normalize_names(points)
    want = {1: "app_user_login", 2: "app_user_login", 3: "app_Memory", 4: "app_memory", 5: None}
    assert {r.id: r.name for r in named.collect()} == want
    assert {r.id: r.name for r in M.normalize_names(named).collect()} == want
    assert _ids(M.filter_names(named, drop=["app_user_login"])) == [3, 4, 5]
    assert _ids(M.filter_names(named, keep=["app_memory", "app_user"])) == [4]


def test_projection_removes_tags_and_fields_but_no_other_point(points):
    def tags(**lists):
        return {r.id: r.tags for r in M.project_point(points, **lists).collect()}

    assert tags(drop_tags=["host"]) == {1: {"KPI": "true"}, 2: {"KPI": "True"}, 3: {"area": "x"}, 4: {}, 5: {"area": "y", "KPI": None}}
    assert tags(keep_tags=["host", "area"], drop_tags=["area"]) == {1: {"host": "a"}, 2: {}, 3: {"host": "b"}, 4: {}, 5: {}}
    assert tags(keep_tags=[], drop_fields=["v"]) == {3: {}, 4: {}}
