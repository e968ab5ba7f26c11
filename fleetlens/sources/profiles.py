"""Reader for request profiler dumps.

A dump body is a JSON object from request id to an entry with
request_content (JSON text holding ``action``), start_time and duration in
ms, username, user_roles, form_name, still_running and database_queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTRY_TYPE = (
    "struct<request_content:string,start_time:bigint,duration:bigint,username:string,"
    "user_roles:array<string>,form_name:string,still_running:boolean,"
    "database_queries:array<struct<query:string,duration:bigint>>>"
)


def profile_entries(dumps: DataFrame) -> DataFrame:
    """One row per profiled request, with its statements kept as an array."""
    entries = F.from_json(F.col("body"), f"map<string,{ENTRY_TYPE}>")
    exploded = dumps.select("dump_id", "app_id", "instance_index", F.explode(entries).alias("request_id", "e"))
    start = F.col("e.start_time")
    return exploded.select(
        "dump_id",
        "request_id",
        "app_id",
        "instance_index",
        F.get_json_object(F.col("e.request_content"), "$.action").alias("action"),
        start.alias("start_time"),
        F.col("e.duration").alias("duration"),
        F.col("e.username").alias("username"),
        F.col("e.user_roles").alias("user_roles"),
        F.col("e.form_name").alias("form_name"),
        F.col("e.still_running").alias("still_running"),
        F.when(F.col("e.database_queries").isNotNull(), F.size("e.database_queries")).otherwise(F.lit(0)).alias("query_count"),
        F.timestamp_seconds(F.floor(start / 1000)).alias("start"),
        F.timestamp_seconds(F.floor((start + F.col("e.duration")) / 1000)).alias("end"),
        F.col("e.database_queries").alias("database_queries"),
    )


PROFILE_COLUMNS = [
    "dump_id",
    "request_id",
    "app_id",
    "instance_index",
    "action",
    "start_time",
    "duration",
    "username",
    "user_roles",
    "form_name",
    "still_running",
    "query_count",
    "start",
    "end",
]
