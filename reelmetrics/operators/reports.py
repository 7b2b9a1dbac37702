"""Report queries: live audience, title, subscriber, campaign and dashboard views.

Each report computes all entities in one job; a lookup of one id is a filter on
the result, which Catalyst pushes down to the scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.ranking import rank_desc, top_with_position
from reelmetrics.functions.scores import health_label, health_score
from reelmetrics.operators.alerts import newest_first
from reelmetrics.operators.churn import latest_subscription
from reelmetrics.operators.marts import DEFAULT_CPM, _completion_ratio, revenue
from reelmetrics.functions.numeric import key_to_date, ratio_half_up
from reelmetrics.operators.warehouse import Warehouse


def _ts(value: _dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def audience_live(fact_view: DataFrame, as_of: _dt.datetime, minutes: int = 60) -> DataFrame:
    """Users and events in the last ``minutes`` before ``as_of`` and before the newest event."""
    ts = F.col("event_timestamp")
    latest = fact_view.agg(F.max("event_timestamp")).scalar()
    now_bound = _ts(as_of) - F.expr(f"INTERVAL {minutes} MINUTES")
    latest_bound = latest - F.expr(f"INTERVAL {minutes} MINUTES")
    counts = fact_view.where(ts >= F.least(now_bound, latest_bound)).agg(
        F.count_distinct(F.when(ts >= now_bound, F.col("user_id"))).alias("users_now"),
        F.count_if(ts >= now_bound).cast("long").alias("events_now"),
        F.count_distinct(F.when(ts >= latest_bound, F.col("user_id"))).alias("users_before_latest"),
        F.count_if(ts >= latest_bound).cast("long").alias("events_before_latest"),
        F.max("event_timestamp").alias("latest_event_at"))
    since = (F.unix_micros(_ts(as_of)) - F.unix_micros(F.col("latest_event_at"))) / F.lit(60_000_000.0)
    return counts.select(
        F.lit(minutes).cast("int").alias("window_minutes"), "users_now", "events_now", "latest_event_at",
        since.alias("minutes_since_latest_event"),
        F.coalesce(since <= minutes, F.lit(False)).alias("is_live"),
        "users_before_latest", "events_before_latest")


def audience_by_device(fact_view: DataFrame, minutes: int = 60) -> DataFrame:
    """Distinct viewers per device in the window ending at the newest view event."""
    bound = fact_view.agg(F.max("event_timestamp")).scalar() - F.expr(f"INTERVAL {minutes} MINUTES")
    return (fact_view.where(F.col("event_timestamp") >= bound).groupBy("device_name")
            .agg(F.count_distinct("user_id").alias("users")))


def content_scorecard(wh: Warehouse, performance: DataFrame) -> DataFrame:
    """Lifetime title performance plus completion rate, rank by watch time and catalogue size."""
    views = wh.views_with_titles().where(F.col("watch_seconds").isNotNull())
    completion = views.groupBy("content_id").agg(F.avg(_completion_ratio(False)).alias("completion_rate"))
    total_titles = performance.agg(F.count(F.lit(1))).scalar()
    scored = performance.withColumn("_rank_value", F.coalesce(F.col("total_watch_seconds"),
                                                              F.lit(0).cast("decimal(20,2)")))
    ranked = rank_desc(scored, "_rank_value", "rank_by_watch_time")
    return ranked.join(completion, on="content_id", how="left").select(
        "content_id", "genre", "language", "total_views", "total_watch_seconds", "avg_watch_seconds",
        "unique_viewers", "completions", "completion_rate", "rank_by_watch_time",
        total_titles.alias("total_titles"))


def content_daily_trend(fact_view: DataFrame, n: int = 30) -> DataFrame:
    """Views and watch seconds on each title's latest ``n`` active days."""
    daily = (fact_view.groupBy("content_id", "date_key")
             .agg(F.count(F.lit(1)).alias("views"),
                  F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("decimal(20,2)").alias("watch_seconds")))
    w = Window.partitionBy("content_id").orderBy(F.desc("date_key"))
    return (daily.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select("content_id", key_to_date("date_key").alias("full_date"), "views", "watch_seconds"))


def top_content(performance: DataFrame, genre: str | None = None, limit: int = 20) -> DataFrame:
    """Top titles by total watch time (nulls last), optionally within one genre."""
    df = performance if genre is None else performance.where(F.col("genre") == genre)
    top = top_with_position(df, [F.desc_nulls_last("total_watch_seconds"), F.asc("content_id")], limit)
    return top.select("position", "content_id", "genre", "language", "total_views", "total_watch_seconds",
                      "unique_viewers", "completions")


def subscriber_360(wh: Warehouse, engagement: DataFrame, scores: DataFrame) -> DataFrame:
    """Per user: profile, latest subscription, score and health, engagement, inactivity, tickets."""
    latest = latest_subscription(wh.fact_subscription, undated_wins=False)
    activity = (engagement.groupBy("user_id")
                .agg(F.sum("total_watch_seconds").cast("decimal(20,2)").alias("_watch"),
                     F.sum("session_count").alias("_sessions"),
                     F.avg("completion_rate").alias("avg_completion_rate"),
                     F.max("full_date").alias("last_active_date")))
    newest = engagement.agg(F.max("full_date")).scalar()
    tickets = (wh.fact_support.groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("_tickets"), F.max("created_at").alias("latest_ticket_at")))
    p = F.col("churn_probability")
    return (wh.dim_user.select("user_id", "subscription_type", "region", "device")
            .join(latest, on="user_id", how="left")
            .join(scores.select("user_id", "churn_probability", "risk_tier"), on="user_id", how="left")
            .join(activity, on="user_id", how="left")
            .join(tickets, on="user_id", how="left")
            .select("user_id", "subscription_type", "region", "device", "subscription_id", "plan", "status",
                    "start_date", p.cast("double").alias("churn_probability"), "risk_tier",
                    health_score(p).alias("health_score"), health_label(health_score(p)).alias("health_label"),
                    F.coalesce("_watch", F.lit(0).cast("decimal(20,2)")).alias("total_watch_seconds"),
                    F.coalesce("_sessions", F.lit(0)).cast("long").alias("sessions"),
                    "avg_completion_rate", "last_active_date",
                    F.datediff(newest, F.col("last_active_date")).cast("int").alias("days_inactive"),
                    F.coalesce("_tickets", F.lit(0)).cast("long").alias("total_tickets"), "latest_ticket_at"))


def subscriber_recent(wh: Warehouse, engagement: DataFrame, alerts: DataFrame, days: int = 30,
                      tickets: int = 5, recent_alerts: int = 5) -> DataFrame:
    """Per user: latest active days (oldest first), latest tickets and related alerts (newest first).

    Each list is cut to its size with a per-user ``row_number`` before it is
    gathered, so no user's list can grow with the data.
    """
    by_user_day = Window.partitionBy("user_id").orderBy(F.desc("full_date"))
    day_rows = (engagement.withColumn("_r", F.row_number().over(by_user_day)).where(F.col("_r") <= days)
                .groupBy("user_id")
                .agg(F.sort_array(F.collect_list(F.struct("full_date", "total_watch_seconds",
                                                          "session_count"))).alias("recent_days")))
    by_ticket = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("ticket_id"))
    ticket_rows = (wh.fact_support.withColumn("_r", F.row_number().over(by_ticket)).where(F.col("_r") <= tickets)
                   .groupBy("user_id")
                   .agg(F.sort_array(F.collect_list(F.struct("_r", "ticket_id", "issue_type", "created_at")))
                        .alias("_t"))
                   .select("user_id", F.transform("_t", lambda t: F.struct(
                       t["ticket_id"].alias("ticket_id"), t["issue_type"].alias("issue_type"),
                       t["created_at"].alias("created_at"))).alias("recent_tickets")))
    users = wh.dim_user.select("user_id")
    related = alerts.join(users, alerts["related_entity"] == users["user_id"], how="inner")
    by_alert = Window.partitionBy("user_id").orderBy(*newest_first(alerts))
    alert_rows = (related.withColumn("_r", F.row_number().over(by_alert)).where(F.col("_r") <= recent_alerts)
                  .groupBy("user_id")
                  .agg(F.sort_array(F.collect_list(F.struct("_r", "alert_type", "severity", "status",
                                                            "trigger_reason"))).alias("_a"))
                  .select("user_id", F.transform("_a", lambda a: F.struct(
                      a["alert_type"].alias("alert_type"), a["severity"].alias("severity"),
                      a["status"].alias("status"), a["trigger_reason"].alias("trigger_reason")))
                      .alias("recent_alerts")))
    present = (day_rows.select("user_id").unionByName(ticket_rows.select("user_id"))
               .unionByName(alert_rows.select("user_id")).distinct())
    empty_days = F.array().cast("array<struct<full_date:date,total_watch_seconds:decimal(20,2),session_count:bigint>>")
    empty_tickets = F.array().cast("array<struct<ticket_id:string,issue_type:string,created_at:timestamp>>")
    empty_alerts = F.array().cast(
        "array<struct<alert_type:string,severity:string,status:string,trigger_reason:string>>")
    return (users.join(present, on="user_id", how="left_semi")
            .join(day_rows, on="user_id", how="left").join(ticket_rows, on="user_id", how="left")
            .join(alert_rows, on="user_id", how="left")
            .select("user_id", F.coalesce("recent_days", empty_days).alias("recent_days"),
                    F.coalesce("recent_tickets", empty_tickets).alias("recent_tickets"),
                    F.coalesce("recent_alerts", empty_alerts).alias("recent_alerts")))


def churn_ranking(scores: DataFrame, users: DataFrame, tier: str | None = "high", limit: int = 50,
                  offset: int = 0) -> DataFrame:
    """A page of users by churn probability (descending, then id) within an optional tier."""
    df = scores if tier is None else scores.where(F.col("risk_tier") == tier)
    total = df.agg(F.count(F.lit(1))).scalar()
    page = top_with_position(df, [F.desc("churn_probability"), F.asc("user_id")], limit, offset)
    return (page.join(users.select("user_id", "subscription_type", "region", "device"), on="user_id", how="left")
            .select("position", "user_id", "subscription_type", "region", "device",
                    F.col("churn_probability").cast("double").alias("churn_probability"), "risk_tier",
                    total.alias("total"))
            .orderBy("position"))


def campaign_summary(ad_mart: DataFrame, limit: int = 100, cpm: str = DEFAULT_CPM) -> DataFrame:
    """Lifetime totals per campaign with rates and revenue recomputed from the sums."""
    totals = (ad_mart.groupBy("campaign_id")
              .agg(F.sum("ad_opportunities").cast("long").alias("ad_opportunities"),
                   F.sum("impressions").cast("long").alias("impressions"),
                   F.sum("clicks").cast("long").alias("clicks")))
    imp = F.col("impressions")
    out = totals.select(
        "campaign_id", "ad_opportunities", "impressions", "clicks",
        ratio_half_up(imp, "ad_opportunities", 4).alias("ad_fill_rate"),
        F.when(imp > 0, ratio_half_up("clicks", imp, 4)).alias("ctr"),
        revenue(imp, cpm, 16).alias("estimated_revenue_usd"),
        F.lit(cpm).cast("decimal(4,2)").alias("assumed_cpm_usd"))
    top = top_with_position(out, [F.desc_nulls_last("impressions"), F.asc("campaign_id")], limit)
    return top.orderBy("position").drop("position")


def dashboard_kpis(wh: Warehouse, completion: DataFrame, retention: DataFrame, ad_mart: DataFrame,
                   alerts: DataFrame, cpm: str = DEFAULT_CPM) -> DataFrame:
    """The one-row executive dashboard."""
    views = wh.fact_view.agg(
        F.round(F.coalesce(F.sum("watch_seconds"), F.lit(0)).cast("decimal(30,2)") / F.lit(3600), 1)
        .cast("double").alias("total_watch_hours"),
        F.count(F.lit(1)).alias("total_views"), F.count_distinct("user_id").alias("active_users"))
    comp = completion.agg(F.sum(F.col("avg_completion_rate") * F.col("sample_size")) / F.sum("sample_size")).scalar()
    ret = retention.agg(F.avg(F.col("day_over_day_retention_rate").cast("double"))).scalar()
    subs = wh.fact_subscription.agg(
        F.count(F.lit(1)).alias("s_total"), F.count_if(F.col("status") == "active").alias("s_active"),
        F.count_if(F.col("status").isin("cancelled", "expired")).alias("s_lost"))
    ads = ad_mart.agg(F.sum("ad_opportunities").alias("_o"), F.sum("impressions").alias("_i"),
                      F.sum("clicks").alias("_c"))
    open_alerts = (alerts.where(F.col("status") == "open").groupBy("severity").agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.map_from_entries(F.collect_list(F.struct("severity", "n")))))
    open_map = open_alerts.scalar()
    s = {c: subs.select(c).scalar() for c in ("s_total", "s_active", "s_lost")}
    a = {c: ads.select(c).scalar() for c in ("_o", "_i", "_c")}
    rev = F.coalesce(revenue(a["_i"], cpm, 20).cast("double"), F.lit(0.0))
    return views.select(
        "total_watch_hours", "total_views", "active_users", comp.alias("completion_rate"),
        ret.alias("retention_day_over_day"), s["s_total"].cast("long").alias("subscribers_total"),
        s["s_active"].cast("long").alias("subscribers_active"), s["s_lost"].cast("long").alias("subscribers_lost"),
        F.when(a["_o"] > 0, a["_i"] / a["_o"]).alias("ad_fill_rate"),
        F.when(a["_i"] > 0, a["_c"] / a["_i"]).alias("ctr"), rev.alias("estimated_revenue_usd"),
        F.coalesce(open_map, F.create_map().cast("map<string,bigint>")).cast("map<string,bigint>")
        .alias("open_alerts"))


def watch_time_trend(watch_mart: DataFrame, n: int = 30) -> DataFrame:
    """Daily watch seconds and views over the latest ``n`` dates, oldest first."""
    daily = (watch_mart.groupBy("full_date")
             .agg(F.sum("total_watch_seconds").cast("decimal(20,2)").alias("watch_seconds"),
                  F.sum("view_count").cast("long").alias("views")))
    return daily.orderBy(F.desc("full_date")).limit(n).orderBy("full_date")


def subscriber_trend(growth_mart: DataFrame, n: int = 30) -> DataFrame:
    """New and cumulative subscriptions over the latest ``n`` start dates, oldest first."""
    return (growth_mart.select("full_date", "new_subscriptions", "cumulative_subscriptions")
            .orderBy(F.desc("full_date")).limit(n).orderBy("full_date"))


def top_genres(watch_mart: DataFrame, n: int = 8) -> DataFrame:
    """Genres with the most watch time."""
    per = watch_mart.groupBy("genre").agg(F.sum("total_watch_seconds").cast("decimal(20,2)").alias("watch_seconds"))
    return top_with_position(per, [F.desc_nulls_last("watch_seconds"), F.asc("genre")], n) \
        .select("position", "genre", "watch_seconds").orderBy("position")


def event_feed(fact_view: DataFrame, fact_ad: DataFrame, limit: int = 30) -> DataFrame:
    """The newest view and ad events together; each side is cut to ``limit`` before the union."""
    order = [F.desc("ts"), F.asc("kind"), F.asc("id")]
    views = fact_view.select(F.lit("view").alias("kind"), F.col("event_id").alias("id"),
                             F.col("event_timestamp").alias("ts"), "user_id", "content_id",
                             F.col("event_type").alias("detail"))
    detail = (F.when(F.col("click") == 1, "click").when(F.col("impression") == 1, "impression")
              .otherwise("no_fill"))
    ads = fact_ad.select(F.lit("ad").alias("kind"), F.col("ad_event_id").alias("id"),
                         F.col("event_timestamp").alias("ts"), "user_id", "content_id", detail.alias("detail"))
    both = views.orderBy(*order).limit(limit).unionByName(ads.orderBy(*order).limit(limit))
    return top_with_position(both, order, limit).select(
        "position", "kind", "id", "ts", "user_id", "content_id", "detail").orderBy("position")


def forecast_with_history(forecast: DataFrame, watch_mart: DataFrame, history_days: int = 14) -> DataFrame:
    """The forecast rows together with the latest actual days, for one chart."""
    actual = (watch_mart.groupBy("full_date").agg(F.sum("total_watch_seconds").alias("_ws"))
              .orderBy(F.desc("full_date")).limit(history_days)
              .select(F.lit("actual").alias("kind"), F.col("full_date").alias("date"),
                      F.col("_ws").cast("double").alias("watch_seconds"),
                      F.lit(None).cast("double").alias("predicted_watch_seconds"),
                      F.lit(None).cast("double").alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound"),
                      F.lit(None).cast("string").alias("model_version")))
    fc = forecast.select(F.lit("forecast").alias("kind"), F.col("forecast_date").alias("date"),
                         F.lit(None).cast("double").alias("watch_seconds"), "predicted_watch_seconds",
                         "lower_bound", "upper_bound", "model_version")
    return actual.unionByName(fc).orderBy("date", "kind")


def risk_summary(scores: DataFrame, alerts: DataFrame, engagement_anomalies: DataFrame, ad_anomalies: DataFrame,
                 content_surges: DataFrame, top_users: int = 5) -> DataFrame:
    """Users per tier, anomaly counts, open alerts, the top churn risks and an overall level."""
    tiers = scores.agg(F.count_if(F.col("risk_tier") == "low").alias("users_low"),
                       F.count_if(F.col("risk_tier") == "medium").alias("users_medium"),
                       F.count_if(F.col("risk_tier") == "high").alias("users_high"))
    open_ = alerts.where(F.col("status") == "open")
    crit = open_.agg(F.count_if(F.col("severity") == "critical")).scalar()
    warn = open_.agg(F.count_if(F.col("severity") == "warning")).scalar()
    top = (scores.orderBy(F.desc("churn_probability"), F.asc("user_id")).limit(top_users)
           .agg(F.sort_array(F.collect_list(F.struct(
               (-F.col("churn_probability")).alias("_p"), F.col("user_id").alias("_u")))).alias("_top"))
           .select(F.transform("_top", lambda x: x["_u"]).alias("t"))).scalar()
    level = F.when(crit > 0, "high").when(warn > 0, "medium").otherwise("low")
    return tiers.select(
        F.col("users_low").cast("long"), F.col("users_medium").cast("long"), F.col("users_high").cast("long"),
        engagement_anomalies.agg(F.count(F.lit(1))).scalar().alias("engagement_drops"),
        ad_anomalies.agg(F.count(F.lit(1))).scalar().alias("ad_anomaly_count"),
        content_surges.agg(F.count(F.lit(1))).scalar().alias("content_surge_count"),
        crit.cast("long").alias("open_critical"), warn.cast("long").alias("open_warning"),
        level.alias("overall_risk_level"),
        F.coalesce(top, F.array().cast("array<string>")).alias("top_churn_users"))


def cohort_retention(fact_view: DataFrame) -> DataFrame:
    """Of the viewers whose first view fell in a week (from Monday), how many watched in each week since."""
    weeks = fact_view.select("user_id", F.to_date(F.date_trunc("week", "event_timestamp")).alias("week")).distinct()
    # A user has one row a week, so these groups stay small.
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active_users"))
    started = active.where("week = cohort_week").select("cohort_week", F.col("active_users").alias("cohort_users"))
    return active.join(started, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_users", "active_users",
        ratio_half_up("active_users", "cohort_users", 4).alias("retention_rate"))


def ad_frequency(fact_ad: DataFrame) -> DataFrame:
    """Click-through rate of each campaign's first, second, ... impression on a user.

    Impressions are numbered within each day, from where the days before have ended; so no user's history is sorted whole.
    """
    key = ["campaign_id", "user_id"]
    rows = fact_ad.where("impression = 1").select(*key, "click", "event_timestamp", "ad_event_id", F.to_date("event_timestamp").alias("day"))
    before = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*key, "day").agg(F.count(F.lit(1)).alias("n")).select(*key, "day", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    seen = F.row_number().over(Window.partitionBy(*key, "day").orderBy("event_timestamp", "ad_event_id"))
    shown = rows.withColumn("seen", seen).join(earlier, [*key, "day"]).select("campaign_id", "click", (F.col("seen") + F.col("earlier")).cast("int").alias("exposure"))
    counts = shown.groupBy("campaign_id", "exposure").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(F.col("click") == 1).cast("long").alias("clicks"))
    return counts.select("campaign_id", "exposure", "users", "clicks", ratio_half_up("clicks", "users", 4).alias("ctr"))
