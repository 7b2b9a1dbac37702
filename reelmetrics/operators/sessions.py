"""Sessionisation of viewing.

A session ends at a gap of more than ``gap_minutes`` or a change of title.  One
user may hold a large share of all views, so the work is not windowed over a
user's whole history: each user's rows are cut into day chunks, sessions are
numbered inside each chunk, and a small table of per-chunk boundaries (first
and last row of each chunk) decides whether a chunk's first row continues the
session that ended the previous chunk.  Only that boundary table is windowed
per user, and it has one row per active day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MINUTES = 30


def viewing_sessions(fact_view: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """One row per session: first event, user, title, start, end, events and watch seconds."""
    gap_us = gap_minutes * 60 * 1_000_000
    rows = fact_view.select("event_id", "user_id", "content_id", "event_timestamp", "watch_seconds",
                            F.to_date("event_timestamp").alias("_day"))
    order = Window.partitionBy("user_id", "_day").orderBy("event_timestamp", "event_id")
    prev_ts = F.lag("event_timestamp").over(order)
    prev_content = F.lag("content_id").over(order)
    starts_in_chunk = (prev_ts.isNotNull()
                       & ((F.unix_micros("event_timestamp") - F.unix_micros(prev_ts) > F.lit(gap_us))
                          | ~F.col("content_id").eqNullSafe(prev_content)))
    marked = (rows.withColumn("_start", starts_in_chunk.cast("int"))
              .withColumn("_local", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow))))
    chunks = marked.groupBy("user_id", "_day").agg(
        F.min(F.struct("event_timestamp", "event_id", "content_id")).alias("_first"),
        F.max(F.struct("event_timestamp", "event_id", "content_id")).alias("_last"),
        F.max("_local").alias("_inner_starts"))
    by_user = Window.partitionBy("user_id").orderBy("_day")
    prev_last = F.lag("_last").over(by_user)
    opens = (prev_last.isNull()
             | (F.unix_micros(F.col("_first.event_timestamp")) - F.unix_micros(prev_last["event_timestamp"])
                > F.lit(gap_us))
             | ~F.col("_first.content_id").eqNullSafe(prev_last["content_id"]))
    offsets = (chunks.withColumn("_opens", opens.cast("int"))
               .withColumn("_starts", F.col("_opens") + F.col("_inner_starts"))
               .withColumn("_offset", F.coalesce(F.sum("_starts").over(
                   by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("_opens"))
               .select("user_id", "_day", "_offset"))
    numbered = marked.join(offsets, on=["user_id", "_day"], how="inner").withColumn(
        "_session", F.col("_offset") + F.col("_local"))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min(F.struct("event_timestamp", "event_id", "content_id")).alias("_first"),
                 F.max("event_timestamp").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("decimal(20,2)").alias("watch_seconds"))
            .select(F.col("_first.event_id").alias("first_event_id"), "user_id",
                    F.col("_first.content_id").alias("content_id"),
                    F.col("_first.event_timestamp").alias("session_start"), "session_end", "events",
                    "watch_seconds"))
