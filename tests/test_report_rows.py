"""Reports on small made-up marts and facts, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from helpers import partial_warehouse, values
from reelmetrics.operators import marts, reports

D1, D2, D3 = (dt.date(2026, 1, day) for day in (1, 2, 3))
SCORES = "user_id string, churn_probability double, risk_tier string"
VIEWS = "event_id string, user_id string, content_id string, date_key int, event_timestamp timestamp, event_type string, watch_seconds decimal(10,2)"


def at(day, hour):
    return dt.datetime(2026, 1, day, hour)


@pytest.fixture(scope="module")
def wh(spark):
    views = [("V1", "U1", "C1", 20260101, at(1, 10), "complete", Decimal(600)), ("V2", "U2", "C1", 20260102, at(2, 10), "play", Decimal(300)),
             ("V3", "U2", "C1", 20260103, at(3, 10), "play", None), ("V4", "U1", "C2", 20260103, at(3, 11), "play", Decimal(1200)),
             ("V5", "U1", "C3", 20260103, at(3, 12), "play", None)]
    titles = [("C1", "Drama", "en", 10.0), ("C2", "Comedy", "fr", 10.0), ("C3", "Drama", "en", 0.0), ("C4", "Drama", "en", 5.0)]
    subscriptions = [("S1", "U1", 20260101, "active"), ("S2", "U2", 20260101, "cancelled"), ("S3", "U3", 20260103, "expired"), ("S4", "U4", None, "paused")]
    ads = [("A1", "U1", "C1", "X", at(3, 12), 1, 1), ("A2", "U1", "C1", "X", at(3, 12), 1, 0), ("A3", "U2", "C1", "X", at(1, 1), 0, 0)]
    return partial_warehouse(
        fact_view=spark.createDataFrame(views, VIEWS),
        dim_content=spark.createDataFrame(titles, "content_id string, genre string, language string, duration_min double"),
        fact_subscription=spark.createDataFrame(subscriptions, "subscription_id string, user_id string, start_date_key int, status string"),
        fact_ad=spark.createDataFrame(ads, "ad_event_id string, user_id string, content_id string, campaign_id string, event_timestamp timestamp, impression int, click int"))


def test_title_performance_scorecard_and_top(wh):
    performance = marts.mart_content_performance(wh)
    assert sorted(values(performance)) == [
        ("C1", "Drama", "en", 3, Decimal(900), 450.0, 2, 1), ("C2", "Comedy", "fr", 1, Decimal(1200), 1200.0, 1, 0),
        ("C3", "Drama", "en", 1, None, None, 1, 0)]
    cards = {r.content_id: (r.completion_rate, r.rank_by_watch_time, r.total_titles) for r in reports.content_scorecard(wh, performance).collect()}
    assert cards == {"C1": (0.75, 2, 3), "C2": (1.0, 1, 3), "C3": (None, 3, 3)}
    top = lambda **options: [(r.position, r.content_id) for r in reports.top_content(performance, **options).collect()]
    assert sorted(top()) == [(1, "C2"), (2, "C1"), (3, "C3")]
    assert top(genre="Drama", limit=1) == [(1, "C1")]


def test_title_trend_keeps_the_latest_active_days(wh):
    trend = [r for r in values(reports.content_daily_trend(wh.fact_view, 2)) if r[0] == "C1"]
    assert sorted(trend) == [("C1", D2, 1, Decimal(300)), ("C1", D3, 1, Decimal(0))]


def test_subscriber_growth_and_trend(wh):
    growth = marts.mart_subscriber_growth(wh)
    assert sorted(values(growth)) == [(D1, 2, 1, 1, 2, None), (D3, 1, 0, 0, 3, -1)]
    assert values(reports.subscriber_trend(growth)) == [(D1, 2, 2), (D3, 1, 3)]
    assert values(reports.subscriber_trend(growth, 1)) == [(D3, 1, 3)]


def test_event_feed_orders_ties_by_kind_and_id(wh):
    feed = values(reports.event_feed(wh.fact_view, wh.fact_ad, 4).select("position", "kind", "id", "detail"))
    assert feed == [(1, "ad", "A1", "click"), (2, "ad", "A2", "impression"), (3, "view", "V5", "play"), (4, "view", "V4", "play")]


def test_watch_time_reports(spark):
    mart = spark.createDataFrame(
        [(D1, "Drama", Decimal(10), 1), (D2, "Drama", Decimal(20), 2), (D2, "Comedy", Decimal(30), 1), (D3, "Anime", Decimal(5), 1)],
        "full_date date, genre string, total_watch_seconds decimal(20,2), view_count long")
    assert values(reports.watch_time_trend(mart, 2)) == [(D2, Decimal(50), 3), (D3, Decimal(5), 1)]
    assert values(reports.top_genres(mart, 2)) == [(1, "Comedy", Decimal(30)), (2, "Drama", Decimal(30))]
    forecast = spark.createDataFrame([(dt.date(2026, 1, 4), 7.0, 6.0, 8.0, "v1")],
                                     "forecast_date date, predicted_watch_seconds double, lower_bound double, upper_bound double, model_version string")
    assert values(reports.forecast_with_history(forecast, mart, 2)) == [
        ("actual", D2, 50.0, None, None, None, None), ("actual", D3, 5.0, None, None, None, None),
        ("forecast", dt.date(2026, 1, 4), None, 7.0, 6.0, 8.0, "v1")]


def test_campaign_rates_come_from_the_sums(spark):
    mart = spark.createDataFrame([(D1, "X", 1000, 900, 9), (D2, "X", 1000, 600, 6), (D1, "Y", 10, 0, 0)],
                                 "full_date date, campaign_id string, ad_opportunities long, impressions long, clicks long")
    assert values(reports.campaign_summary(mart, cpm="4.00")) == [
        ("X", 2000, 1500, 15, Decimal("0.75"), Decimal("0.01"), Decimal(6), Decimal(4)), ("Y", 10, 0, 0, Decimal(0), None, Decimal(0), Decimal(4))]


def test_churn_ranking_pages_within_a_tier(spark):
    scores = spark.createDataFrame([("U1", 0.8, "high"), ("U2", 0.9, "high"), ("U3", 0.8, "high"), ("U4", 0.1, "low")], SCORES)
    users = spark.createDataFrame([("U3", "Free", "North", "TV")], "user_id string, subscription_type string, region string, device string")
    assert values(reports.churn_ranking(scores, users, "high", 2, 1)) == [
        (2, "U1", None, None, None, 0.8, "high", 3), (3, "U3", "Free", "North", "TV", 0.8, "high", 3)]
    assert [r.user_id for r in reports.churn_ranking(scores, users, None).collect()] == ["U2", "U1", "U3", "U4"]


def test_dashboard_and_risk_summary(spark, wh):
    alerts = spark.createDataFrame([("open", "warning"), ("open", "warning"), ("acknowledged", "critical")], "status string, severity string")
    completion = spark.createDataFrame([(0.5, 1), (1.0, 3)], "avg_completion_rate double, sample_size long")
    retention = spark.createDataFrame([(Decimal("0.2"),), (Decimal("0.4"),), (None,)], "day_over_day_retention_rate decimal(6,4)")
    ads = spark.createDataFrame([(2000, 1500, 15)], "ad_opportunities long, impressions long, clicks long")
    row = reports.dashboard_kpis(wh, completion, retention, ads, alerts, "4.00").first()
    assert (row.total_watch_hours, row.total_views, row.active_users, row.completion_rate) == (0.6, 5, 2, 0.875)
    assert row.retention_day_over_day == pytest.approx(0.3)
    assert (row.subscribers_total, row.subscribers_active, row.subscribers_lost) == (4, 1, 2)
    assert (row.ad_fill_rate, row.ctr, row.estimated_revenue_usd, row.open_alerts) == (0.75, 0.01, 6.0, {"warning": 2})
    scores = spark.createDataFrame([("U1", 0.8, "high"), ("U2", 0.9, "high"), ("U3", 0.8, "high"), ("U4", 0.1, "low")], SCORES)
    found = spark.range(2)
    assert values(reports.risk_summary(scores, alerts, found, found.limit(0), found.limit(1), 2)) == [
        (1, 0, 3, 2, 0, 1, 0, 2, "medium", ["U2", "U1"])]


def test_subscriber_recent_cuts_each_list(spark):
    users = spark.createDataFrame([("U1",), ("U2",)], "user_id string")
    tickets = spark.createDataFrame([(f"T{k}", "U1", "Login", at(k, 1)) for k in (1, 2, 3)], "ticket_id string, user_id string, issue_type string, created_at timestamp")
    days = spark.createDataFrame([("U1", d, Decimal(5), 1) for d in (D1, D2, D3)], "user_id string, full_date date, total_watch_seconds decimal(20,2), session_count long")
    alerts = spark.createDataFrame([("a", "retention_campaign", "warning", "open", "high risk", "U1", at(3, 1), 3, 1)],
                                   "alert_id string, alert_type string, severity string, status string, trigger_reason string, related_entity string, triggered_at timestamp, rule_order int, rule_rank int")
    rows = reports.subscriber_recent(partial_warehouse(dim_user=users, fact_support=tickets), days, alerts, days=2, tickets=2).collect()
    assert [r.user_id for r in rows] == ["U1"]
    assert [d.full_date for d in rows[0].recent_days] == [D2, D3]
    assert [t.ticket_id for t in rows[0].recent_tickets] == ["T3", "T2"]
    assert [a.trigger_reason for a in rows[0].recent_alerts] == ["high risk"]
