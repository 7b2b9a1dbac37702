import datetime as dt

from helpers import CONTENT, USERS, warehouse
from reelmetrics.operators import marts, reports

AS_OF = dt.datetime(2026, 1, 2, 0, 0)


def _wh(spark):
    views = [("V1", "U1", "C1", "play", "100", "2026-01-01 10:00:00", 1),
             ("V2", "U2", "C1", "play", "50", "2026-01-01 23:30:00", 2),
             ("V3", "U1", "C1", "pause", "20", "2026-01-01 23:59:00", 3)]
    subs = [("S1", "U1", "Basic", "active", "2025-01-01", 1), ("S2", "U1", "Premium", "cancelled", None, 2),
            ("S3", "U2", "Basic", "active", None, 3)]
    tickets = [("T1", "U1", "Billing", "2026-01-01 09:00:00", 1), ("T2", "U1", "Login", "2026-01-01 11:00:00", 2)]
    return warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views, subscriptions_raw=subs,
                     support_raw=tickets)


def test_subscriber_360_prefers_dated_subscriptions(spark):
    wh = _wh(spark)
    scores = spark.createDataFrame([("U1", 0.655, "medium")],
                                   "user_id string, churn_probability double, risk_tier string")
    rows = {r.user_id: r for r in reports.subscriber_360(wh, marts.mart_engagement_daily(wh), scores).collect()}
    assert (rows["U1"].subscription_id, rows["U1"].status) == ("S1", "active")
    assert (rows["U2"].subscription_id, rows["U2"].start_date) == ("S3", None)
    assert rows["U3"].subscription_id is None and rows["U3"].sessions == 0 and rows["U3"].days_inactive is None
    assert (rows["U1"].health_score, rows["U1"].health_label) == (34, "at_risk")
    assert rows["U2"].health_score is None and rows["U1"].total_tickets == 2
    assert str(rows["U1"].latest_ticket_at) == "2026-01-01 11:00:00"


def test_audience_live_windows(spark):
    wh = _wh(spark)
    row = reports.audience_live(wh.fact_view, AS_OF, 60).first()
    assert (row.users_now, row.events_now) == (2, 2)
    assert (row.users_before_latest, row.events_before_latest) == (2, 2)
    assert row.minutes_since_latest_event == 1.0 and row.is_live
    devices = {r.device_name: r.users for r in reports.audience_by_device(wh.fact_view).collect()}
    assert devices == {"TV": 1, "Web": 1}
