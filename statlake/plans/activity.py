"""Jobs over ``events``: raw activity of users, one row per event."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.text import present
from statlake.sources import read_table, write_table

#: A user who does nothing for longer than this starts a new visit.
VISIT_GAP = timedelta(minutes=30)


def churn_table(events: DataFrame, horizon: timedelta = timedelta(days=1)) -> DataFrame:
    """Training rows for a churn model: each user's activity up to a cutoff, and
    as ``churn`` whether nothing followed.

    The cutoff lies ``horizon`` before the latest event.  ``sessions`` counts
    visits, ``revenue`` adds up purchases and ``recency`` is the number of full
    days since the last event.  Events without a user or a time are left out,
    and rows that are equal as a whole count once.

    Events are first reduced to half-hours per user, inside which no visit can
    end.  The window that counts visits therefore sees at most 48 rows per user
    and day, however busy a user is.
    """
    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    # One value, kept as text so that its type stays that of the column.
    latest = known.agg(F.max("ts").cast("string")).first()[0]
    cutoff = F.lit(latest).cast(events.schema["ts"].dataType) - F.lit(horizon)

    age = cutoff - F.col("ts")
    part = lambda unit: F.date_part(F.lit(unit), age).cast("int")
    half_hour = F.when(F.col("ts") <= cutoff, part("DAY") * 48 + part("HOUR") * 2 + F.floor(part("MINUTE") / 30))
    spans = known.groupBy("user_id", half_hour.alias("half_hour")).agg(F.min(age).alias("newest"), F.max(age).alias("oldest"))
    before = F.lead("newest").over(Window.partitionBy("user_id").orderBy(F.col("half_hour").asc_nulls_first()))
    seen = F.col("half_hour").isNotNull()
    starts = seen & (before.isNull() | (before - F.col("oldest") > F.lit(VISIT_GAP)))
    users = spans.withColumn("starts", starts).groupBy("user_id").agg(
        F.min(seen).cast("int").alias("churn"), F.count_if("starts").cast("int").alias("sessions"),
        F.date_part(F.lit("DAY"), F.min(F.when(seen, F.col("newest")))).cast("int").alias("recency"))

    # Only purchases can be counted twice, so only they are compared as whole rows.
    revenue = (known.where((F.col("event_type") == "purchase") & present("value") & (F.col("ts") <= cutoff)).distinct()
               .groupBy("user_id").agg(F.sum("value").alias("revenue")))
    return users.where("sessions > 0").join(revenue, "user_id", "left").select(
        "user_id", "churn", "sessions", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "recency")


def activity_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn training rows from raw events: visits, revenue, recency, and who never came back."""
    return churn_table(read_table(spark, data_dir, "events"))


def activity_churn_table_job(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the churn training rows as Parquet under ``out_dir``."""
    return write_table(activity_churn_table(spark, data_dir), os.path.join(out_dir, "activity_churn"))


ACTIVITY_CHURN_TABLE_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT max(ts) - INTERVAL 1 DAY AS cutoff FROM e),
b AS (SELECT e.*, cutoff, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS previous FROM e, c WHERE ts <= cutoff)
SELECT user_id, (user_id NOT IN (SELECT user_id FROM e, c WHERE ts > cutoff))::INT AS churn,
       count(*) FILTER (WHERE previous IS NULL OR ts - previous > INTERVAL 30 MINUTE)::INT AS sessions,
       coalesce(sum(value) FILTER (WHERE event_type = 'purchase' AND value::VARCHAR NOT IN ('nan', '-nan')), 0) AS revenue,
       (date_diff('microsecond', max(ts), any_value(cutoff)) // 86400000000)::INT AS recency
FROM b GROUP BY user_id
"""
