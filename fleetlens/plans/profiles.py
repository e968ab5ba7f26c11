"""Request profiler jobs over the landed ``profile_dumps`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import requests as R
from fleetlens.operators import statements
from fleetlens.sources.profiles import PROFILE_COLUMNS, profile_entries
from fleetlens.sources.tables import read_table

REPORT_COLUMNS = ["app_id", "rank", "request_id", "action", "username", "duration", "start", "query_count"]


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_entries(read_table(spark, base_dir, "profile_dumps"))


def parse_request_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per profiled request of every dump."""
    return _entries(spark, base_dir).select(*PROFILE_COLUMNS)


def ranked_requests(spark: SparkSession, base_dir: str, k: int = 50, min_ms: int = 1000) -> DataFrame:
    """Top ``k`` requests of at least ``min_ms`` per app, with their statements kept."""
    return R.slowest_requests(_entries(spark, base_dir), k, min_ms)


def slow_request_report(spark: SparkSession, base_dir: str, k: int = 50, min_ms: int = 1000) -> DataFrame:
    """The slowest requests per app, ranked from 0 (see ``write_profile_report`` for the export)."""
    return ranked_requests(spark, base_dir, k, min_ms).select(*REPORT_COLUMNS)


def request_queries(spark: SparkSession, base_dir: str, k: int = 50, min_ms: int = 1000) -> DataFrame:
    """The database statements of the ranked slow requests."""
    return R.request_queries(ranked_requests(spark, base_dir, k, min_ms))


def slowest_requests_fleet(spark: SparkSession, base_dir: str, k: int = 50, min_ms: int = 1000) -> DataFrame:
    """The ``k`` slowest requests of the whole fleet."""
    return R.slowest_requests_fleet(_entries(spark, base_dir), k, min_ms)


def statement_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The database statements that cost each app most time, over all its profiled requests."""
    return statements.statement_load(profile_entries(read_table(spark, base_dir, "profile_dumps")))


def write_profile_report(report: DataFrame, dst: str) -> None:
    """Tab-separated export without header, slowest first.

    The sort is a range-partitioned global sort, so every output file holds a
    contiguous run of the order and the files read in name order are sorted.
    """
    ordered = report.orderBy(F.desc("duration"), "request_id", "app_id")
    ordered.write.mode("overwrite").option("sep", "\t").option("header", "false").csv(dst)


# Reference SQL (DuckDB) used by the tests.

SLOWEST_REQUESTS_FLEET_SQL = """
WITH e AS (
  SELECT dump_id, app_id, unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON)))) AS kv
  FROM profile_dumps),
r AS (
  SELECT kv.key AS request_id, app_id, dump_id,
         json_extract_string(json_extract_string(kv.value, '$.request_content'), '$.action') AS action,
         TRY_CAST(json_extract(kv.value, '$.duration') AS BIGINT) AS duration
  FROM e),
u AS (
  SELECT DISTINCT ON (request_id) * FROM r
  ORDER BY request_id, coalesce(duration, -4611686018427387904) DESC, dump_id DESC)
SELECT CAST(row_number() OVER (ORDER BY duration DESC, request_id) - 1 AS INTEGER) AS rank,
       request_id, app_id, action, duration
FROM u WHERE duration >= 1000
ORDER BY duration DESC, request_id
LIMIT 50
"""
