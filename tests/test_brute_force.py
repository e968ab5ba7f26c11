"""Jobs without reference SQL, compared with plain pandas versions over whole tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from fleetlens.plans import jvm

LEVELS = ["TRACE", "DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]


def nearest_rank(values, p):
    v = sorted(values)
    return v[max(math.ceil(p * len(v)), 1) - 1]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _tag_key(m):
    return tuple(sorted(dict(m).items()))


def test_last_good_snapshot_and_counter_increase(spark, folder):
    ar = pd.read_parquet(f"{folder}/admin_responses.parquet")
    polls = ar.groupby("poll_id").agg(app_id=("app_id", "first"), inst=("instance_index", "first"), ts=("ts", "min")).reset_index()
    good = {
        pid
        for pid, g in ar.groupby("poll_id")
        if {"runtime_statistics", "server_statistics"} <= {a for a, res in zip(g.action, g.result) if res == 0}
    }
    want = {}
    for _, g in polls.groupby(["app_id", "inst"]):
        last = None
        for r in g.sort_values(["ts", "poll_id"]).itertuples():
            if r.poll_id in good:
                want[r.poll_id], last = (r.poll_id, False), r.poll_id
            else:
                want[r.poll_id] = (last, True)
    got = {r.poll_id: (r.source_poll_id, r.stale) for r in jvm.last_good_snapshot(spark, folder).collect()}
    assert got == want

    rates = jvm.counter_rates(spark, folder).toPandas()
    want = {}
    for key, g in rates.groupby(["app_id", "instance_index", "family", "key"]):
        prev = None
        for r in g.sort_values(["ts", "poll_id"]).itertuples():
            step = 0 if prev is None else (r.value - prev if r.value >= prev else r.value)
            k = key + (r.ts.floor("h"),)
            inc, n = want.get(k, (0, 0))
            want[k] = (inc + step, n + 1)
            prev = r.value
    got = {
        (r.app_id, r.instance_index, r.family, r.key, pd.Timestamp(r.window_start)): (r.increase, r.samples)
        for r in jvm.counter_increase(spark, folder).collect()
    }
    assert got == want


BUILTINS = {"/p/", "/rest-doc/", "/link/", "/api-doc/", "/odata-doc/", "/ws-doc/"}


def test_instance_labels(spark, folder):
    import json

    from fleetlens.plans import dimension

    def strict(text):
        try:
            items = json.loads(text)
        except (TypeError, ValueError):
            return {}
        out = {}
        for s in items if isinstance(items, list) else []:
            if isinstance(s, str) and s.count(":") == 1:
                k, v = s.split(":")
                out.pop(k, None)
                out[k] = v
        return out

    want = {}
    for a in pd.read_parquet(f"{folder}/apps.parquet").itertuples():
        tags = strict(a.tags_json)
        host = a.uri.split(".")[0] if a.uri is not None else None
        ov = dict(a.overrides) if a.overrides is not None else {}
        if ov.get("service"):
            service = ov["service"]
        elif "service" in tags:
            service = tags["service"] or host
        else:
            service = tags.get("app") or host
        env = ov["env"] if ov.get("env") else tags.get("env", "none")
        version = ov["version"] if ov.get("version") else tags.get("version", a.model_version)
        parts = [f"{k}:{v}" for k, v in sorted(tags.items())]
        parts += [f"{k}:{v}" for k, v in (("env", env), ("service", service), ("version", version)) if k not in tags and v is not None]
        want[a.app_id] = (tuple(sorted(tags.items())), host, service, env, version, ",".join(parts))
    got = {
        r.app_id: (_tag_key(r.tags), r.host_label, r.service, r.env, r.version, r.label_string)
        for r in dimension.resolve_instance_tags(spark, folder).collect()
    }
    assert got == want



# Collector-specific pool names and the standard name each counts as.
POOL_ALIASES = {
    "PS Eden Space": "Eden Space",
    "Par Eden Space": "Eden Space",
    "G1 Eden Space": "Eden Space",
    "PS Survivor Space": "Survivor Space",
    "Par Survivor Space": "Survivor Space",
    "G1 Survivor Space": "Survivor Space",
    "PS Old Gen": "Tenured Gen",
    "CMS Old Gen": "Tenured Gen",
    "G1 Old Gen": "Tenured Gen",
}
COMMON_POOLS = {"permanent": ["Metaspace"], "eden": ["Eden Space"], "survivor": ["Survivor Space"], "tenured": ["Tenured Gen"]}
POOLS_BY_JAVA = {
    8: {"code": ["Code Cache"], **COMMON_POOLS},
    11: {"code": ["CodeHeap 'non-nmethods'", "CodeHeap 'profiled nmethods'", "CodeHeap 'non-profiled nmethods'"], **COMMON_POOLS},
}
POOL_OUTPUTS = ["code", "permanent", "eden", "survivor", "tenured"]


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _java_major(java_version, runtime_version, memory):
    import re

    if isinstance(java_version, str):
        pattern = r"^1\.([0-9]+)" if java_version.startswith("1.") else r"^([0-9]+)"
        m = re.match(pattern, java_version)
        return int(m.group(1)) if m else None
    if java_version is not None or runtime_version is None:
        return None
    m = re.match(r"^([0-9]+)", runtime_version.strip())
    major = int(m.group(1)) if m else None
    if major == 6:
        return 8
    if major == 5:
        parts = [memory.get(k) for k in ("used_nonheap", "code", "permanent")]
        return 7 if all(map(_is_int, parts)) and parts[0] == parts[1] + parts[2] else 8
    return None


def _pools(major, memory):
    pools = memory.get("memorypools")
    if isinstance(pools, list):
        if major not in POOLS_BY_JAVA:
            return (None,) * 5, "unsupported_java"
        usage = {}
        for p in pools:  # a repeated standard name: the last one wins
            usage[POOL_ALIASES.get(p.get("name"), p.get("name"))] = p.get("usage")
        wanted = POOLS_BY_JAVA[major]
        if not all(n in usage for names in wanted.values() for n in names):
            return (None,) * 5, "missing_pool"
        values = []
        for out in POOL_OUTPUTS:
            parts = [usage[n] for n in wanted[out]]
            values.append(sum(parts) if None not in parts else None)
        return tuple(values), None
    if major is None or major < 8:
        return (None,) * 5, "unsupported_java"

    def get(k):
        return memory.get(k) if _is_int(memory.get(k)) else None

    parts = [get("used_heap"), get("tenured"), get("permanent")]
    tenured = parts[0] - parts[1] - parts[2] if None not in parts else None
    return (get("code"), get("eden"), get("tenured"), get("permanent"), tenured), None


def test_memory_pools(spark, folder):
    import json

    answers = pd.read_parquet(f"{folder}/admin_responses.parquet")
    apps = pd.read_parquet(f"{folder}/apps.parquet")
    runtime_versions = dict(zip(apps.app_id, apps.runtime_version))
    ok = answers[answers.action.isin(["runtime_statistics", "server_statistics"]) & (answers.result == 0)]
    polls = {}
    for r in ok.itertuples():
        poll = polls.setdefault(r.poll_id, {"app_id": r.app_id})
        poll[r.action] = json.loads(r.body).get("feedback") or {}
    want = {}
    for poll_id, poll in polls.items():
        if "server_statistics" not in poll:
            continue
        merged = {**poll.get("runtime_statistics", {}), **poll["server_statistics"]}
        memory = merged.get("memory") or {}
        major = _java_major(merged.get("java_version"), runtime_versions.get(poll["app_id"]), memory)
        values, error = _pools(major, memory)
        want[poll_id] = (major, values, error)
    got = {
        r.poll_id: (r.java_major, (r.code, r.permanent, r.eden, r.survivor, r.tenured), r.error)
        for r in jvm.standardize_memory_pools(spark, folder).collect()
    }
    assert got == want


def _parse_dump(text):
    import re

    header = re.compile(r"^[0-9a-fA-F]+-[0-9a-fA-F]+\s")
    rows = []
    for line in text.replace("\r\n", "\n").split("\n"):
        if header.match(line):
            tokens = line.split()
            start, end = tokens[0].split("-")
            inode = int(tokens[4]) if len(tokens) > 4 and tokens[4].isdigit() else None
            rows.append({"vm_start": start.lower(), "vm_end": end.lower(), "flags": tokens[1], "inode": inode,
                         "descr": tokens[5] if len(tokens) > 5 else "", "size": 0, "rss": 0, "swap": 0, "_seen": set()})
        elif rows:
            m = re.match(r"^(Size|Rss|Swap):\s+([0-9]+)\s*kB", line)
            if m and m.group(1) not in rows[-1]["_seen"]:
                rows[-1]["_seen"].add(m.group(1))
                rows[-1][m.group(1).lower()] = int(m.group(2))
    return rows


def test_memory_maps_are_parsed(spark, folder):
    from fleetlens.plans import jvm

    dumps = pd.read_parquet(f"{folder}/smaps_dumps.parquet")
    fields = ["vm_start", "vm_end", "flags", "inode", "descr", "size", "rss", "swap"]
    want = {(d.dump_id, pos): tuple(m[f] for f in fields) for d in dumps.itertuples() for pos, m in enumerate(_parse_dump(d.text))}
    assert {(r.dump_id, r.pos): tuple(r[f] for f in fields) for r in jvm.parse_smaps(spark, folder).collect()} == want


def test_process_memory_as_of_latest_dump(spark, folder):
    from fleetlens.plans import jvm

    pools = jvm.standardize_memory_pools(spark, folder).toPandas().set_index("poll_id")
    stats = jvm.merge_admin_stats(spark, folder).toPandas().set_index("poll_id")
    totals = jvm.rss_by_category(spark, folder).toPandas()
    want = {}
    for poll_id, p in pools.iterrows():
        if p.error is not None:
            continue
        s = stats.loc[poll_id]
        dumps = totals[(totals.app_id == s.app_id) & (totals.instance_index == s.instance_index) & (totals.ts <= s.ts)]
        if dumps.empty:
            continue
        d = dumps.sort_values(["ts", "dump_id"]).iloc[-1]
        kb = 1024
        threads = None if pd.isna(s.threads) or pd.isna(s.idle_threads) else int(s.threads - s.idle_threads)
        javaheap = None if pd.isna(s.committed_heap) or pd.isna(s.used_heap) else int(s.committed_heap - s.used_heap)
        want[poll_id] = (
            int(d.dump_id),
            int(d.code) * kb,
            int(d.jar) * kb,
            int(d.arena + d.other) * kb,
            int(d.stack) * kb,
            0,
            int(sum(d[c] for c in ["code", "arena", "jvm_heap", "stack", "jar", "other", "none"])) * kb,
            None if pd.isna(p.code) else int(p.code),
            javaheap,
            threads,
        )
    got = {
        r.poll_id: (r.dump_id, r.nativecode, r.jar, r.nativemem, r.stacks, r.other, r.total, r.codecache, r.javaheap, r.active_threads)
        for r in jvm.process_memory(spark, folder).collect()
    }
    assert got == want


def test_snapshot_sections(spark, folder):
    import re

    from fleetlens.plans import jvm

    answers = pd.read_parquet(f"{folder}/admin_responses.parquet")
    apps = pd.read_parquet(f"{folder}/apps.parquet").set_index("app_id")

    def at_least(text, bound):
        if text is None:
            return False
        m = re.match(r"^([0-9]+(?:\.[0-9]+){0,3})", text.strip())
        return bool(m) and [int(x) for x in m.group(1).split(".")] >= list(bound)

    want = {}
    for poll_id, g in answers.groupby("poll_id"):
        app_id, index = g.app_id.iloc[0], int(g.instance_index.iloc[0])
        app = apps.loc[app_id] if app_id in apps.index else None
        paid = app is not None and app.tier == "paid"
        leader = index == 0
        version = app.runtime_version if app is not None else None
        push = app is not None and app.push_metrics is True and at_least(version, (9, 7, 0))
        want[poll_id] = (
            paid and leader,
            paid and leader,
            paid and leader,
            paid,
            paid,
            paid and not push,
            paid and push,
            not paid and not push,
            paid and leader and at_least(version, (7, 4, 0)),
            True,
        )
    flags = ["database", "storage", "health", "critical_logs", "jvm", "runtime_full", "smaps_memory", "sessions", "file_size", "user_sessions_blank"]
    got = {r.poll_id: tuple(r[f] for f in flags) for r in jvm.select_snapshot_sections(spark, folder).collect()}
    assert got == want
