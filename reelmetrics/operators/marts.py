"""The seven KPI marts, their tests and the rate check.

Every mart aggregates first and only then applies its window, so each window
sees one row per day (per genre and device at most) and never fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import key_to_date, ratio_half_up
from reelmetrics.operators.warehouse import Warehouse

DEFAULT_CPM = "2.00"
MART_NAMES = ["mart_watch_time", "mart_completion_rate", "mart_retention", "mart_subscriber_growth",
              "mart_ad_performance", "mart_content_performance", "mart_engagement_daily"]


def _completion_ratio(null_watch_as_complete: bool):
    """min(watch / (minutes * 60), 1) for titles with a positive duration, else null."""
    ws = F.col("watch_seconds").cast("double")
    minutes = F.col("duration_min").cast("double")
    ratio = F.least(ws / (minutes * 60), F.lit(1.0))
    if null_watch_as_complete:
        ratio = F.least(F.coalesce(ws / (minutes * 60), F.lit(1.0)), F.lit(1.0))
    return F.when(minutes > 0, ratio)


def daily_watch_time(views: DataFrame) -> DataFrame:
    """Watch seconds and view count per day, genre and device over views with known watch time."""
    return (views.where(F.col("watch_seconds").isNotNull())
            .groupBy(key_to_date("date_key").alias("full_date"), "genre", "device_name")
            .agg(F.sum("watch_seconds").cast("decimal(20,2)").alias("total_watch_seconds"),
                 F.count(F.lit(1)).alias("view_count")))


def with_watch_changes(daily: DataFrame) -> DataFrame:
    """Adds the mean, and the change against the previous row of the same genre and device."""
    w = Window.partitionBy("genre", "device_name").orderBy("full_date")
    return daily.select(
        "full_date", "genre", "device_name", "total_watch_seconds", "view_count",
        (F.col("total_watch_seconds").cast("double") / F.col("view_count")).alias("avg_watch_seconds"),
        (F.col("total_watch_seconds") - F.lag("total_watch_seconds").over(w)).cast("decimal(20,2)")
        .alias("change_vs_prev_day"),
    )


def mart_watch_time(wh: Warehouse) -> DataFrame:
    """Per day, genre and device: watch time, views, mean and change against the group's previous row."""
    return with_watch_changes(daily_watch_time(wh.views_with_titles()))


def daily_completion(views: DataFrame) -> DataFrame:
    """Mean completion ratio per day and genre, over known watch time and positive durations."""
    return (views.where(F.col("watch_seconds").isNotNull() & (F.col("duration_min") > 0))
            .groupBy(key_to_date("date_key").alias("full_date"), "genre")
            .agg(F.avg(_completion_ratio(False)).alias("avg_completion_rate"),
                 F.count(F.lit(1)).alias("sample_size")))


def with_completion_changes(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("genre").orderBy("full_date")
    return daily.select("full_date", "genre", "avg_completion_rate", "sample_size",
                        (F.col("avg_completion_rate") - F.lag("avg_completion_rate").over(w))
                        .alias("change_vs_prev_day"))


def mart_completion_rate(wh: Warehouse) -> DataFrame:
    """Per day and genre: mean completion ratio and its change against the genre's previous row."""
    return with_completion_changes(daily_completion(wh.views_with_titles()))


def daily_actives(views: DataFrame) -> DataFrame:
    """Active viewers per day, and how many of them were also active the calendar day before.

    A user's previous active day comes from ``lag`` over that user's distinct
    days, replacing a self-join.
    """
    user_days = views.select("user_id", key_to_date("date_key").alias("full_date")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("full_date")
    flagged = user_days.withColumn(
        "_retained", F.coalesce(F.date_add(F.lag("full_date").over(by_user), 1) == F.col("full_date"),
                                F.lit(False)))
    return flagged.groupBy("full_date").agg(F.count(F.lit(1)).alias("active_users"),
                                            F.count_if("_retained").cast("long").alias("retained_from_prev_day"))


def with_retention_rates(daily: DataFrame) -> DataFrame:
    """Adds the share of the previous row's viewers who came back."""
    return daily.select(
        "full_date", "active_users", "retained_from_prev_day",
        ratio_half_up("retained_from_prev_day", F.lag("active_users").over(Window.orderBy("full_date")), 4)
        .alias("day_over_day_retention_rate"),
    )


def mart_retention(wh: Warehouse) -> DataFrame:
    """Per day: active viewers, viewers also active the calendar day before, and the retention rate."""
    return with_retention_rates(daily_actives(wh.fact_view))


def mart_subscriber_growth(wh: Warehouse) -> DataFrame:
    """Per start date: new, active and cancelled subscriptions, running total and change."""
    subs = wh.fact_subscription.where(F.col("start_date_key").isNotNull())
    daily = (subs.groupBy(key_to_date("start_date_key").alias("full_date"))
             .agg(F.count(F.lit(1)).alias("new_subscriptions"),
                  F.count_if(F.col("status") == "active").cast("long").alias("new_active_subscriptions"),
                  F.count_if(F.col("status") == "cancelled").cast("long").alias("new_cancelled_subscriptions")))
    w = Window.orderBy("full_date")
    return daily.select(
        "full_date", "new_subscriptions", "new_active_subscriptions", "new_cancelled_subscriptions",
        F.sum("new_subscriptions").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("long").alias("cumulative_subscriptions"),
        (F.col("new_subscriptions") - F.lag("new_subscriptions").over(w)).alias("change_vs_prev_day"),
    )


def revenue(impressions, cpm: str = DEFAULT_CPM, precision: int = 14):
    """impressions / 1000 * CPM, rounded half up to cents, from exact decimals."""
    return F.round(impressions.cast("decimal(20,0)") * F.lit(cpm).cast("decimal(10,2)") / F.lit(1000), 2) \
        .cast(f"decimal({precision},2)")


def mart_ad_performance(wh: Warehouse, cpm: str = DEFAULT_CPM) -> DataFrame:
    """Per day and campaign: opportunities, impressions, clicks, fill rate, CTR and revenue."""
    daily = (wh.fact_ad.groupBy(key_to_date("date_key").alias("full_date"), "campaign_id")
             .agg(F.count(F.lit(1)).alias("ad_opportunities"),
                  F.sum("impression").cast("long").alias("impressions"),
                  F.sum("click").cast("long").alias("clicks")))
    imp = F.col("impressions")
    return daily.select(
        "full_date", "campaign_id", "ad_opportunities", "impressions", "clicks",
        ratio_half_up(imp, "ad_opportunities", 4).alias("ad_fill_rate"),
        F.when(imp > 0, ratio_half_up("clicks", imp, 4)).alias("ctr"),
        revenue(imp, cpm).alias("estimated_revenue_usd"),
        F.lit(cpm).cast("decimal(4,2)").alias("assumed_cpm_usd"),
    )


def mart_content_performance(wh: Warehouse) -> DataFrame:
    """Lifetime per viewed title: views, watch time, mean, distinct viewers, completions."""
    titles = wh.dim_content.select("content_id", "genre", "language")
    per_title = (wh.fact_view.groupBy("content_id")
                 .agg(F.count("event_id").alias("total_views"),
                      F.sum("watch_seconds").cast("decimal(20,2)").alias("total_watch_seconds"),
                      F.count("watch_seconds").alias("_known"),
                      F.count_distinct("user_id").alias("unique_viewers"),
                      F.count_if(F.col("event_type") == "complete").cast("long").alias("completions")))
    return per_title.join(titles, on="content_id", how="inner").select(
        "content_id", "genre", "language", "total_views", "total_watch_seconds",
        F.when(F.col("_known") > 0, F.col("total_watch_seconds").cast("double") / F.col("_known"))
        .alias("avg_watch_seconds"),
        "unique_viewers", "completions",
    )


def mart_engagement_daily(wh: Warehouse, skip_unknown_watch: bool = False) -> DataFrame:
    """Per user and day: watch time (null as 0), view events and mean completion ratio.

    A view with unknown watch time counts as fully complete unless
    ``skip_unknown_watch`` is set.
    """
    views = wh.views_with_titles()
    ratio = _completion_ratio(not skip_unknown_watch)
    return (views.groupBy("user_id", "date_key")
            .agg(F.sum(F.coalesce(F.col("watch_seconds"), F.lit(0).cast("decimal(10,2)")))
                 .cast("decimal(20,2)").alias("total_watch_seconds"),
                 F.count(F.lit(1)).alias("session_count"),
                 F.avg(ratio).alias("completion_rate"))
            .select("user_id", "date_key", key_to_date("date_key").alias("full_date"), "total_watch_seconds",
                    "session_count", "completion_rate"))


BUILDERS = {
    "mart_watch_time": mart_watch_time,
    "mart_completion_rate": mart_completion_rate,
    "mart_retention": mart_retention,
    "mart_subscriber_growth": mart_subscriber_growth,
    "mart_ad_performance": mart_ad_performance,
    "mart_content_performance": mart_content_performance,
    "mart_engagement_daily": mart_engagement_daily,
}


def build_all(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: build(wh) for name, build in BUILDERS.items()}


def rate_violations(completion: DataFrame, ads: DataFrame) -> DataFrame:
    """Mart rows whose completion, fill or click-through rate lies outside [0, 1]."""
    def outside(df, mart, entity, metric):
        v = F.col(metric).cast("double")
        return df.where((v < 0) | (v > 1)).select(
            F.lit(mart).alias("mart"), "full_date", F.col(entity).alias("entity"), F.lit(metric).alias("metric"),
            v.alias("value"))
    return (outside(completion, "mart_completion_rate", "genre", "avg_completion_rate")
            .unionByName(outside(ads, "mart_ad_performance", "campaign_id", "ad_fill_rate"))
            .unionByName(outside(ads, "mart_ad_performance", "campaign_id", "ctr")))


NOT_NULL_TESTS = [("mart_watch_time", "full_date"), ("mart_watch_time", "total_watch_seconds"),
                  ("mart_completion_rate", "avg_completion_rate"), ("mart_retention", "full_date"),
                  ("mart_retention", "active_users"), ("mart_subscriber_growth", "full_date"),
                  ("mart_content_performance", "content_id"), ("mart_engagement_daily", "user_id"),
                  ("mart_engagement_daily", "date_key")]
UNIQUE_TESTS = [("mart_retention", "full_date"), ("mart_subscriber_growth", "full_date"),
                ("mart_content_performance", "content_id")]
RANGE_TEST = "rates_within_0_and_1"


def quality_gate(marts: dict[str, DataFrame]) -> DataFrame:
    """The thirteen mart tests: (test_name, mart, column_name, failures, status)."""
    parts = []
    for mart, col in NOT_NULL_TESTS:
        parts.append(marts[mart].agg(F.count_if(F.col(col).isNull()).alias("failures"))
                     .select(F.lit("not_null").alias("test_name"), F.lit(mart).alias("mart"),
                             F.lit(col).alias("column_name"), "failures"))
    for mart, col in UNIQUE_TESTS:
        dupes = marts[mart].groupBy(col).count().where(F.col("count") > 1)
        parts.append(dupes.agg(F.count(F.lit(1)).alias("failures"))
                     .select(F.lit("unique").alias("test_name"), F.lit(mart).alias("mart"),
                             F.lit(col).alias("column_name"), "failures"))
    violations = rate_violations(marts["mart_completion_rate"], marts["mart_ad_performance"])
    parts.append(violations.agg(F.count(F.lit(1)).alias("failures"))
                 .select(F.lit(RANGE_TEST).alias("test_name"), F.lit(None).cast("string").alias("mart"),
                         F.lit(None).cast("string").alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("test_name", "mart", "column_name", F.col("failures").cast("long"),
                      F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))
