"""Physical plans: the properties the jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from fleetlens.plans import  jvm, profiles
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_app_top_k_is_cut_before_the_shuffle(spark, sf001):
    plan = _plan(profiles.slow_request_report(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _read_schemas(df) -> list[str]:
    """The full read schema of every Parquet scan in the plan."""
    plan = df._jdf.queryExecution().sparkPlan()  # the physical plan before adaptive re-planning
    leaves = plan.collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan parquet") or "FileSourceScan" in leaf.getClass().getName():
            out.append(leaf.requiredSchema().simpleString())
    return out


def test_action_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jvm.merge_admin_stats(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*In\(action", plan) or "PushedFilters: [IsNotNull(action)" in plan
