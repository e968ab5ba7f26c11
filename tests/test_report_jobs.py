"""Profile, access, catalog and merge jobs compared with plain Python versions or their laws."""

from __future__ import annotations

import ipaddress
import json
import math
import re

import pandas as pd
import pytest

from fleetlens.plans import profiles


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _naive(t):
    if t is None or pd.isna(t):
        return None
    t = pd.Timestamp(t)
    return t.tz_convert("UTC").tz_localize(None) if t.tzinfo is not None else t


def _requests(folder):
    rows = []
    for d in pd.read_parquet(f"{folder}/profile_dumps.parquet").itertuples():
        for request_id, e in json.loads(d.body).items():
            try:
                action = json.loads(e.get("request_content")).get("action")
            except (TypeError, ValueError, AttributeError):
                action = None
            rows.append(
                {
                    "dump_id": d.dump_id,
                    "app_id": d.app_id,
                    "request_id": request_id,
                    "action": action,
                    "start_time": e.get("start_time"),
                    "duration": e.get("duration"),
                    "username": e.get("username"),
                    "queries": e.get("database_queries") or [],
                }
            )
    return rows


def test_profiles_and_slow_requests(spark, folder):
    rows = _requests(folder)
    want = {}
    for r in rows:
        start = r["start_time"]
        want[(r["dump_id"], r["request_id"])] = (
            r["action"],
            r["duration"],
            r["username"],
            len(r["queries"]),
            None if start is None else pd.Timestamp(start // 1000, unit="s"),
            None if start is None or r["duration"] is None else pd.Timestamp((start + r["duration"]) // 1000, unit="s"),
        )
    got = {
        (r.dump_id, r.request_id): (r.action, r.duration, r.username, r.query_count, _naive(r.start), _naive(r.end))
        for r in profiles.parse_request_profiles(spark, folder).collect()
    }
    assert got == want

    best = {}
    for r in rows:
        key = (r["duration"] if r["duration"] is not None else -(2**62), r["dump_id"])
        if r["request_id"] not in best or key > best[r["request_id"]][0]:
            best[r["request_id"]] = (key, r)
    slow = [r for _, r in best.values() if r["duration"] is not None and r["duration"] >= 1000]
    report, statements = {}, {}
    for app_id in {r["app_id"] for r in slow}:
        ranked = sorted((r for r in slow if r["app_id"] == app_id), key=lambda r: (-r["duration"], r["request_id"]))[:50]
        for rank, r in enumerate(ranked):
            start = r["start_time"]
            report[(app_id, rank)] = (r["request_id"], r["action"], r["username"], r["duration"], None if start is None else pd.Timestamp(start // 1000, unit="s"), len(r["queries"]))
            qs = r["queries"] or [None]
            for pos, q in enumerate(qs):
                statements[(app_id, rank, None if q is None else pos)] = (r["request_id"], None if q is None else q.get("query"), None if q is None else q.get("duration"))
    got = {
        (r.app_id, r.rank): (r.request_id, r.action, r.username, r.duration, _naive(r.start), r.query_count)
        for r in profiles.slow_request_report(spark, folder).collect()
    }
    assert got == report
    got = {(r.app_id, r.rank, r.pos): (r.request_id, r.query, r.duration) for r in profiles.request_queries(spark, folder).collect()}
    assert got == statements


def _network(text):
    try:
        return ipaddress.ip_network(text.strip(), strict=False)
    except ValueError:
        return None


def _address(text):
    try:
        return ipaddress.ip_address(text.strip())
    except ValueError:
        return None


def _issuer(text):
    return text.lower().replace("oid.2.5.4.97", "organizationidentifier")


def _version_at_least(text, bound):
    m = re.match(r"^([0-9]+(?:\.[0-9]+){0,3})", text.strip()) if text is not None else None
    return bool(m) and [int(x) for x in m.group(1).split(".")] >= list(bound)
