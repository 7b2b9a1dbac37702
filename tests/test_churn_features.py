from helpers import CONTENT, USERS, warehouse
from reelmetrics.operators import churn, marts


def test_features_latest_subscription_and_recency(spark):
    views = [("V1", "U1", "C1", "play", "100", "2026-01-01 10:00:00", 1),
             ("V2", "U1", "C1", "play", "50", "2026-01-05 10:00:00", 2),
             ("V3", "U2", "C1", "play", None, "2026-01-03 10:00:00", 3)]
    subs = [("S1", "U1", "Basic", "active", "2025-01-01", 1),
            ("S2", "U1", "Premium", "cancelled", None, 2),
            ("S3", "U2", "Basic", "active", "2025-03-01", 3),
            ("S4", "U2", "Family", "expired", "2025-03-01", 4),
            ("S5", "U3", "Basic", "paused", "2025-01-01", 5)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views, subscriptions_raw=subs)
    feats = {r.user_id: r for r in churn.churn_features(wh, marts.mart_engagement_daily(wh)).collect()}
    assert set(feats) == {"U1", "U2", "U3"}
    assert (feats["U1"].plan, feats["U1"].status, feats["U1"].churn) == ("Premium", "cancelled", 1)
    assert (feats["U2"].plan, feats["U2"].churn) == ("Family", 1)
    assert (feats["U3"].status, feats["U3"].churn) == ("paused", 0)
    assert feats["U1"].total_watch_seconds == 150.0 and feats["U1"].session_count == 2
    assert feats["U1"].days_since_last_active == 0 and feats["U2"].days_since_last_active == 2
    assert feats["U3"].days_since_last_active == 2 and feats["U3"].total_watch_seconds == 0.0
    assert feats["U2"].avg_completion_rate == 1.0 and feats["U3"].avg_completion_rate == 0.0


def test_features_without_activity_use_999(spark):
    subs = [("S1", "U1", "Basic", "active", "2025-01-01", 1)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, subscriptions_raw=subs)
    rows = churn.churn_features(wh, marts.mart_engagement_daily(wh)).collect()
    assert [(r.user_id, r.days_since_last_active) for r in rows] == [("U1", 999)]
