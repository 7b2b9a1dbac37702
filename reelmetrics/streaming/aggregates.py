"""Running aggregates of streamed views, kept current as they arrive.

Each update computes the dates that a batch touches again from their stored facts, and writes these dates alone.
Recomputing from stored facts, rather than adding deltas, makes a replayed batch harmless: it produces exactly the same
rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.operators.marts import daily_watch_time
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.loader import STREAM_SOURCE, Added

WATCH_DAILY = "stream_watch_time_daily"
LIVE_AUDIENCE = "stream_live_audience"


def _stream_views(store: TableStore, added: Added) -> DataFrame:
    """All streamed views of the dates that the batch touches."""
    return store.only(store.read("fact_view"), added.views, "date_key").where(F.col("source_file") == STREAM_SOURCE)


def watch_daily_rows(views: DataFrame, dim_content: DataFrame) -> DataFrame:
    """Watch seconds and view count per date, genre and device."""
    return daily_watch_time(views.join(dim_content.select("content_id", "genre"), on="content_id", how="inner"))


def live_audience_rows(views: DataFrame) -> DataFrame:
    """Distinct viewers and events per event-time hour (UTC)."""
    return (views.groupBy(F.date_trunc("hour", "event_timestamp").alias("window_start"))
            .agg(F.count_distinct("user_id").alias("viewers"), F.count(F.lit(1)).alias("events")))


def update_watch_daily(store: TableStore, added: Added) -> None:
    """Refresh the streamed daily watch time of the days this batch touched."""
    store.replace_partitions(WATCH_DAILY, watch_daily_rows(_stream_views(store, added), store.read("dim_content")), ["full_date"])


def update_live_audience(store: TableStore, added: Added) -> None:
    """Refresh the hourly live audience of the days this batch touched."""
    hours = live_audience_rows(_stream_views(store, added))
    store.replace_partitions(LIVE_AUDIENCE, hours.withColumn("full_date", F.to_date("window_start")), ["full_date"])


def reset_aggregates(store: TableStore) -> None:
    for name in (WATCH_DAILY, LIVE_AUDIENCE):
        store.clear(name, ["full_date"])
