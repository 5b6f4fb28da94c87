"""Splitting what users do into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from . import ordered

GAP_MINUTES = 30


def user_sessions(events: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """First and last event, number of events and of purchases for every visit of every user.

    A visit goes on as long as the next event follows by at most ``gap_minutes``;
    it may last any time.  Events without a user or time are left out, and copies
    (equal in id, user, time and type) count once.  Only the type 'purchase', in
    exactly this spelling, is one.

    Visits are found per time range and joined across the borders, so a user
    with most of the events is no burden (see ``ordered``).
    """
    gap = int(gap_minutes * 60_000_000)
    known = events.where("user_id is not null and ts is not null").select("event_id", "user_id", "ts", "event_type").distinct()
    # Simultaneous events always share a visit.
    moments = known.groupBy("user_id", F.unix_micros("ts").alias("at")).agg(
        F.count("*").alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    rows = ordered.in_ranges(moments, "user_id", "at")

    window = ordered.within("user_id", "at")
    starts = F.coalesce((F.col("at") - F.lag("at").over(window) > gap).cast("long"), F.lit(0))
    parts = rows.withColumn("starts", starts).withColumn("part", F.sum("starts").over(window)).groupBy(
        ordered.RANGE, "user_id", "part").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))

    # A range's first part continues the visit before it if the gap across the border is small.
    ranges = Window.partitionBy("user_id").orderBy(ordered.RANGE)
    new = F.coalesce((F.col("first") - F.lag("last").over(ranges) > gap).cast("long"), F.lit(0))
    before = parts.groupBy(ordered.RANGE, "user_id").agg(
        F.min("start").alias("first"), F.max("end").alias("last"), F.max("part").alias("inner")).withColumn("new", new).select(
        ordered.RANGE, "user_id", (F.sum(F.col("new") + F.col("inner")).over(ranges) - F.col("inner")).alias("before"))
    return parts.join(before, [ordered.RANGE, "user_id"]).groupBy("user_id", (F.col("before") + F.col("part")).alias("visit")).agg(
        F.timestamp_micros(F.min("start")).alias("session_start"), F.timestamp_micros(F.max("end")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).drop("visit")


USER_SESSIONS_SQL = f"""
WITH e AS (
  SELECT DISTINCT event_id, user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL {GAP_MINUTES} MINUTE, true) AS starts FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), n AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM s
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, visit
"""
