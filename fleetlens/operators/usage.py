"""How much the fleet is used: distinct users per day and week, and sessions open at the same time."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import activity_runs

#: A summary of up to 2^14 users is exact; above that its standard error is 0.8 %.
SUMMARY_BITS = 14
#: The days that an app's weekly users are counted over.
WEEK = 7
_SUMMARY = "app_id string, users binary, day date"


def store_daily_users(logins: DataFrame, table: str) -> None:
    """Add the logins (``app_id``, ``ts``, ``user``) to the summaries stored at ``table``.

    A summary is a sketch of an app's distinct users of one UTC day. Its size is bounded, however
    many users there are. Sketches are merged as sets are, so logins that are stored
    again, by a repeated batch or a repeated run, change no count. Logins without a time or user are left out.
    """
    known = logins.where("ts IS NOT NULL AND user != ''")
    daily = known.groupBy("app_id", F.to_date("ts").alias("day")).agg(F.theta_sketch_agg("user", SUMMARY_BITS).alias("users"))
    daily.write.mode("append").partitionBy("day").parquet(table)


def active_users(spark: SparkSession, table: str) -> DataFrame:
    """Daily and weekly distinct users per app, from the stored summaries alone.

    One row for each day on which the seven days ending with it hold a login.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("ahead")
    spread = spark.read.schema(_SUMMARY).parquet(table).select("app_id", "users", F.col("day").alias("_of"), ahead)
    merged = spread.groupBy("app_id", F.date_add("_of", F.col("ahead")).alias("day")).agg(
        F.theta_union_agg(F.when(F.col("ahead") == 0, F.col("users")), SUMMARY_BITS).alias("_day"),
        F.theta_union_agg("users", SUMMARY_BITS).alias("_week"),
    )
    return merged.select(
        "app_id", "day",
        F.coalesce(F.theta_sketch_estimate("_day"), F.lit(0)).cast("bigint").alias("daily_users"),
        F.theta_sketch_estimate("_week").cast("bigint").alias("weekly_users"),
    )


def client_sessions(requests: DataFrame, idle: datetime.timedelta) -> DataFrame:
    """``(app_id, client, start, end)`` of every session in an access log.

    A client is the signed-in user, or the address of a request without one. A session lasts until ``idle`` after its last request.
    """
    signed_in = F.coalesce(F.col("auth_user") != "", F.lit(False))
    client = F.struct(signed_in.alias("signed_in"), F.when(signed_in, F.col("auth_user")).otherwise(F.col("remote_addr")).alias("name"))
    runs = activity_runs(requests.select("app_id", client.alias("client"), "ts"), ["app_id", "client"], idle, joined_at_limit=False)
    return runs.select("app_id", "client", F.col("first").alias("start"), (F.col("last") + F.lit(idle)).alias("end"))


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """How many sessions each app begins and holds open in every UTC hour.

    Sessions are cut at full hours, so an app's hours are counted apart from each other, and openings and
    closings at the same moment are summed before they are put in order.
    """
    hour = datetime.timedelta(hours=1)
    last_hour = F.date_trunc("hour", F.col("end") - F.lit(datetime.timedelta(microseconds=1)))
    parts = sessions.withColumn("hour", F.explode(F.sequence(F.date_trunc("hour", "start"), last_hour, F.lit(hour))))
    opened, closed = F.greatest("start", "hour"), F.least(F.col("end"), F.col("hour") + F.lit(hour))
    length = F.unix_micros(closed) - F.unix_micros(opened)
    begins = (F.col("start") >= F.col("hour")).cast("bigint")
    changes = F.array(
        F.struct(opened.alias("at"), F.lit(1).alias("change"), begins.alias("started"), length.alias("length")),
        F.struct(closed.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("started"), F.lit(0).cast("bigint").alias("length")),
    )
    moments = parts.select("app_id", "hour", F.inline(changes)).groupBy("app_id", "hour", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.sum("length").alias("length")
    )
    so_far = Window.partitionBy("app_id", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.withColumn("open", F.sum("change").over(so_far)).groupBy("app_id", "hour").agg(
        F.sum("started").alias("started"), F.max("open").alias("peak"),
        F.max_by("at", F.struct("open", -F.unix_micros("at"))).alias("peak_at"),
        (F.sum("length") / F.lit(hour // datetime.timedelta(microseconds=1))).alias("mean"),
    )
