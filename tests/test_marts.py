from decimal import Decimal

from helpers import CONTENT, USERS, warehouse
from reelmetrics.operators import marts


def _view(i, user, day, ws="60", content="C1", kind="play"):
    return (f"V{i}", user, content, kind, ws, f"2026-01-0{day} 10:00:00", i)


def test_retention_uses_calendar_day_and_previous_row(spark):
    views = [_view(1, "U1", 1), _view(2, "U2", 1), _view(3, "U1", 2), _view(4, "U1", 4)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views)
    rows = marts.mart_retention(wh).orderBy("full_date").collect()
    assert [r.active_users for r in rows] == [2, 1, 1]
    assert [r.retained_from_prev_day for r in rows] == [0, 1, 0]
    assert [r.day_over_day_retention_rate for r in rows] == [None, Decimal("0.5000"), Decimal("0.0000")]


def test_watch_time_change_against_previous_row(spark):
    views = [_view(1, "U1", 1, "10"), _view(2, "U2", 1, "5"), _view(3, "U1", 3, "40"), _view(4, "U3", 3, None)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views)
    rows = {(str(r.full_date), r.device_name): r for r in marts.mart_watch_time(wh).collect()}
    assert rows[("2026-01-01", "TV")].total_watch_seconds == Decimal("10.00")
    assert rows[("2026-01-03", "TV")].change_vs_prev_day == Decimal("30.00")
    assert rows[("2026-01-03", "TV")].view_count == 1
    assert rows[("2026-01-01", "Web")].change_vs_prev_day is None


def test_unknown_watch_time_counts_complete_only_in_engagement(spark):
    views = [_view(1, "U1", 1, None), _view(2, "U2", 1, "300"), _view(3, "U2", 1, "30", content="C2")]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views)
    eng = {r.user_id: r for r in marts.mart_engagement_daily(wh).collect()}
    assert eng["U1"].completion_rate == 1.0 and eng["U1"].total_watch_seconds == Decimal("0.00")
    assert eng["U2"].completion_rate == 0.5 and eng["U2"].session_count == 2
    comp = marts.mart_completion_rate(wh).collect()
    assert [(r.sample_size, r.avg_completion_rate) for r in comp] == [(1, 0.5)]


def test_ad_flags_all_null_give_null_rates(spark):
    ads = [("A1", "U1", "C1", "CMP-1", "maybe", "maybe", "2026-01-01 00:00:00", 1),
           ("A2", "U1", "C1", "CMP-2", "1", "1", "2026-01-01 00:00:00", 2),
           ("A3", "U2", "C1", "CMP-2", "1", "0", "2026-01-01 00:00:00", 3),
           ("A4", "U2", "C1", "CMP-2", "0", "0", "2026-01-01 00:00:00", 4)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, ads_raw=ads)
    rows = {r.campaign_id: r for r in marts.mart_ad_performance(wh).collect()}
    assert (rows["CMP-1"].impressions, rows["CMP-1"].ctr, rows["CMP-1"].estimated_revenue_usd) == (None, None, None)
    assert rows["CMP-1"].ad_opportunities == 1
    assert (rows["CMP-2"].ad_fill_rate, rows["CMP-2"].ctr) == (Decimal("0.6667"), Decimal("0.5000"))
    assert rows["CMP-2"].estimated_revenue_usd == Decimal("0.00")


def test_quality_gate_passes_on_clean_marts(spark):
    views = [_view(1, "U1", 1), _view(2, "U2", 2)]
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views)
    gate = marts.quality_gate(marts.build_all(wh)).collect()
    assert len(gate) == 13 and all(r.status == "pass" for r in gate)
