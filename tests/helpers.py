"""Comparison helpers: results compared as multisets of normalized rows."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(con, sql: str, cols) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return Counter(tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in rel.fetchall())


def assert_same(got: Counter, want: Counter) -> None:
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra={list(extra)[:3]} missing={list(missing)[:3]}"
