"""What each viewer was watching when an ad came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_SECONDS = 30 * 60


def ad_attribution(fact_ad: DataFrame, fact_view: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Every ad with its user's latest view of the last ``window_seconds``; at equal times the greatest event id wins.

    Time is cut into slices as long as the window, so an ad's view lies in the ad's own slice or the one before. Each view is
    laid into its slice and the next. One ordered pass over a user's slice then finds the latest view of each ad: there are
    no pairs to compare, and a user with a long history is spread over many slices.
    """
    time_slice = F.floor(F.unix_seconds("event_timestamp") / window_seconds)
    view = F.struct(F.col("event_timestamp").alias("at"), "event_id", "content_id", "event_type")
    views = fact_view.select("user_id", "event_timestamp", F.explode(F.array(time_slice, time_slice + 1)).alias("slice"), F.col("event_id").alias("id"), view.alias("view"))
    ads = fact_ad.select("user_id", "event_timestamp", time_slice.alias("slice"), F.struct(
        "ad_event_id", "campaign_id", "impression", "click", F.col("content_id").alias("ad_content_id")).alias("ad"))
    both = views.unionByName(ads, allowMissingColumns=True)
    # Views come before ads of the same time, and later ids after earlier ones.
    order = Window.partitionBy("user_id", "slice").orderBy("event_timestamp", F.col("ad").isNotNull(), "id")
    latest = F.last("view", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("latest", latest).where("ad is not null")
    distance = F.unix_micros("event_timestamp") - F.unix_micros("latest.at")
    near = F.when(distance <= window_seconds * 1_000_000, F.col("latest"))
    return found.withColumn("near", near).select(
        "ad.ad_event_id", "user_id", "ad.campaign_id", "ad.impression", "ad.click", "ad.ad_content_id", F.col("near.event_id").alias("view_event_id"),
        F.col("near.content_id").alias("watched_content_id"), "near.event_type",
        F.when(F.col("near").isNotNull(), F.floor(distance / 1_000_000)).cast("long").alias("seconds_since_view"))
