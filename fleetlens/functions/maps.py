"""Map helpers that never trip over duplicate keys.

``map_from_entries`` and ``map_concat`` fail on a repeated key under Spark's
default policy. Tag lists and JSON objects in the telemetry repeat keys, and
the rule is always "the later one wins", so these helpers fold entries with
that rule instead of changing the session-wide policy.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_STR_MAP = "cast(map() as map<string,string>)"


def empty_map(value_type: str = "string") -> Column:
    return F.expr(f"cast(map() as map<string,{value_type}>)")


def last_wins_map(entries: Column, value_type: str = "string") -> Column:
    """Build a map from an array of (key, value) structs; a later key replaces an earlier one.

    Entries with a NULL key are skipped. NULL input gives an empty map.
    """
    zero = empty_map(value_type)
    folded = F.aggregate(
        entries,
        zero,
        lambda acc, e: F.when(e.getField("key").isNull(), acc).otherwise(
            F.map_concat(
                F.map_filter(acc, lambda k, v: k != e.getField("key")),
                F.create_map(e.getField("key"), e.getField("value")),
            )
        ),
    )
    return F.coalesce(folded, zero)


def prefer(primary: Column, secondary: Column) -> Column:
    """Merge two maps; keys of ``primary`` beat the same keys of ``secondary``."""
    return F.map_concat(
        F.map_filter(secondary, lambda k, v: ~F.map_contains_key(primary, k)),
        primary,
    )
