"""Database statements of profiled requests, compared without their literal values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of a statement. A quoted string or name counts only if it is closed; the second form of a
# string is tried where the text ends inside a doubled quote. All parts together cover any text.
_NAME = '"[^"]*+"'
_STRING = "'[^']*+(?:''[^']*+)*+'|'[^']*+(?:''[^']*+)*'"
_WORD = r"[\p{L}_0-9]++"
_PARTS = rf"""{_NAME}|{_STRING}|{_WORD}|\s++|[^"'\p{{L}}_0-9\s]++|["']"""
_SPACE = " \t\n\x0b\f\r"


def without_literals(statement: Column) -> Column:
    """The statement with ``?`` for every string and number, and single spaces.

    Double-quoted names stay as they are. A number is a run of digits that touches no
    letter or ``_``, so ``1.5`` gives ``?.?``. A quote that is never closed is plain text.
    """
    def plain(part: Column) -> Column:
        literal = part.rlike("^[0-9]+$") | part.startswith("'") & (F.length(part) > 1)
        return F.when(literal, F.lit("?")).when(F.btrim(part, F.lit(_SPACE)) == "", F.lit(" ")).otherwise(part)

    parts = F.regexp_extract_all(statement, F.lit(_PARTS), F.lit(0))
    return F.btrim(F.array_join(F.transform(parts, plain), ""), F.lit(_SPACE))


def statement_load(entries: DataFrame) -> DataFrame:
    """Calls, requests and time per app and statement, and its share of the app's time.

    ``entries`` holds ``dump_id``, ``request_id``, ``app_id`` and ``database_queries``, an array of
    ``query`` and ``duration`` in ms. ``share`` is null for an app whose statements took no time.
    """
    calls = entries.select("app_id", "dump_id", "request_id", F.explode("database_queries").alias("call")).select(
        "app_id", "dump_id", "request_id", without_literals(F.col("call.query")).alias("statement"), F.col("call.duration").alias("ms")
    )
    # Per request first, so that requests are counted without a distinct aggregate.
    requests = calls.groupBy("app_id", "statement", "dump_id", "request_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(F.coalesce("ms", F.lit(0))).alias("total_ms"), F.max("ms").alias("max_ms")
    )
    load = requests.groupBy("app_id", "statement").agg(
        F.sum("calls").alias("calls"), F.count(F.lit(1)).alias("requests"), F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms")
    )
    apps = load.groupBy("app_id").agg(F.sum("total_ms").alias("app_ms"))
    share = F.when(F.col("app_ms") != 0, F.col("total_ms") / F.col("app_ms"))
    return load.join(apps, "app_id").select("app_id", "statement", "calls", "requests", "total_ms", "max_ms", share.alias("share"))
