"""Attribution, reach, survival, funnels, shared audiences, level changes and forecasts against plain calculations on made-up rows."""

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import values
from reelmetrics.operators.attribution import ad_attribution
from reelmetrics.operators.breaks import best_breaks, trend_breaks
from reelmetrics.operators.funnels import viewing_funnels, watched_together
from reelmetrics.operators.reach import audience_reach, daily_viewers, viewers_between
from reelmetrics.operators.seasonal import forecast_series, seasonal_forecast
from reelmetrics.operators.survival import subscriber_survival
from reelmetrics.operators.timeseries import forecast_backtest

T0 = dt.datetime(2026, 1, 1)
VIEWS = "event_id string, user_id string, content_id string, event_type string, event_timestamp timestamp, genre string"
TYPES = ["play", "pause", "skip", "complete", "buffer", "resume"]


def made_up_views(n=1500, days=20, users=12, titles=4):
    """Half of all views are one user's; many times are equal."""
    rng = random.Random(4)
    return [(f"V{k:05d}", "U0" if k % 2 else f"U{rng.randrange(users)}", f"C{rng.randrange(titles)}", rng.choice(TYPES),
             T0 + dt.timedelta(minutes=10 * rng.randrange(days * 144)), f"G{rng.randrange(3)}") for k in range(n)]


@pytest.fixture(scope="module")
def rows():
    return made_up_views()


@pytest.fixture(scope="module")
def views(spark, rows):
    return spark.createDataFrame(rows, VIEWS).withColumn("date_key", F.date_format("event_timestamp", "yyyyMMdd").cast("int")).cache()


def test_attribution_takes_the_latest_view_of_half_an_hour(spark, rows, views):
    rng = random.Random(6)
    ads = [(f"A{k}", f"U{rng.randrange(14)}", "CMP-1", 1, 0, "C9", T0 + dt.timedelta(minutes=5 * rng.randrange(20 * 288))) for k in range(400)]
    found = ad_attribution(spark.createDataFrame(ads, "ad_event_id string, user_id string, campaign_id string, impression int, click int, content_id string, event_timestamp timestamp"), views)
    expected = {}
    for ad, user, *_, at in ads:
        near = [(v[4], v[0], v[2], v[3]) for v in rows if v[1] == user and dt.timedelta(0) <= at - v[4] <= dt.timedelta(minutes=30)]
        best = max(near, default=None)
        expected[ad] = best and (best[1], best[2], best[3], int((at - best[0]).total_seconds()))
    result = found.collect()
    assert len(result) == len(ads) and {r.view_event_id is None for r in result} == {True, False}
    assert {r.ad_event_id: r.view_event_id and tuple(r)[-4:] for r in result} == expected


def test_reach_of_all_periods(spark, rows, views):
    daily = daily_viewers(views)
    seen = defaultdict(set)
    for _, user, _, _, at, genre in rows:
        seen[at.date(), genre].add(user)
        seen[at.date(), None].add(user)
    last = max(day for day, _ in seen)

    def between(day, genre, first, until):
        return set().union(*(seen.get((day - dt.timedelta(k), genre), set()) for k in range(until, first + 1)))

    expected = set()
    for day, genre in itertools.product((T0.date() + dt.timedelta(k) for k in range((last - T0.date()).days + 1)), ("G0", "G1", "G2", None)):
        month = between(day, genre, 27, 0)
        if month:
            week = between(day, genre, 6, 0)
            expected.add((day, genre, len(between(day, genre, 0, 0)), len(week), len(month), len(week & between(day, genre, 13, 7))))
    assert set(values(audience_reach(daily))) == expected
    assert viewers_between(daily, "2026-01-03", "2026-01-04") == len(between(dt.date(2026, 1, 4), None, 1, 0))


def test_reach_has_rows_after_the_last_view_of_a_genre(spark):
    days = [("U1", "A", 20260101), ("U2", "B", 20260101), ("U2", "B", 20260210)]
    found = audience_reach(daily_viewers(spark.createDataFrame(days, "user_id string, genre string, date_key int"))).where("genre = 'A'")
    assert sorted((r.full_date - T0.date()).days for r in found.collect()) == list(range(28))


def test_survival_counts_those_who_are_still_there(spark, views):
    rng = random.Random(9)
    subs = [(f"S{k}", f"U{rng.randrange(14)}", rng.choice(["Basic", "Premium"]), rng.choice(["active", "cancelled", "expired", "paused"]),
             None if k % 9 == 0 else dt.date(2025, 12, 20) + dt.timedelta(rng.randrange(30))) for k in range(40)]
    users = [(f"U{k}", "North" if k % 3 else "South") for k in range(14)]
    seen = views.groupBy("user_id").agg(F.max(F.to_date("event_timestamp")).alias("d")).collect()
    last_view, (first, last) = {r.user_id: r.d for r in seen}, views.agg(F.min(F.to_date("event_timestamp")), F.max(F.to_date("event_timestamp"))).first()
    spans = []
    for user, region in users:
        own = max(((s[4], s[0], s[2], s[3]) for s in subs if s[1] == user and s[4]), default=None)
        if own:
            lost = own[3] in ("cancelled", "expired")
            end = last_view.get(user) if lost else last
            if end and end >= max(own[0], first):
                spans.append(({("all", "all"), ("plan", own[2]), ("region", region)}, (max(own[0], first) - own[0]).days, (end - own[0]).days, lost))
    expected = {}
    for curve in set().union(*(s[0] for s in spans)):
        share = 1.0
        for day in sorted({s[2] for s in spans if curve in s[0] and s[3]}):
            at_risk = sum(curve in s[0] and s[1] <= day <= s[2] for s in spans)
            gone = sum(curve in s[0] and s[3] and s[2] == day for s in spans)
            share *= 1 - gone / at_risk
            expected[(*curve, day)] = (at_risk, gone, round(share, 9))
    found = subscriber_survival(spark.createDataFrame(subs, "subscription_id string, user_id string, plan string, status string, start_date date"), views,
                                spark.createDataFrame(users, "user_id string, region string"))
    assert expected and {tuple(r)[:3]: (r.at_risk, r.lost, round(r.survival, 9)) for r in found.collect()} == expected


def test_funnels_equal_a_regular_expression_over_each_viewers_events(rows, views):
    letters = dict(zip(TYPES, "PbSCbr"))
    events = defaultdict(str)
    for _, user, title, kind, at, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        events[user, title] += letters[kind]
    expected = defaultdict(Counter)
    for (_, title), text in events.items():
        attempts = re.findall("P[^CS]*[CS]?", text)
        expected[title]["viewers"] += bool(attempts)
        for attempt in attempts:
            end = {"C": "completed", "S": "skipped"}.get(attempt[-1], "open")
            expected[title].update(["attempts", end] + ["interrupted"] * ("b" in attempt) + ["completed_straight"] * (end == "completed" and "b" not in attempt))
    found = {r.content_id: {k: v for k, v in r.asDict().items() if k != "content_id" and v} for r in viewing_funnels(views).collect()}
    assert found == {title: {k: v for k, v in c.items() if v} for title, c in expected.items() if c["attempts"]}


def test_all_sets_that_enough_viewers_share(spark):
    rng = random.Random(3)
    watched = {f"U{u}": {f"C{c}" for c in range(7) if rng.random() < 0.9 - c / 9} or {"C0"} for u in range(150)}
    pairs = [(u, c) for u, titles in watched.items() for c in titles for _ in range(2)]
    found = watched_together(spark.createDataFrame(pairs, "user_id string, content_id string"), least_viewers=12, least_share=0.08)
    share = lambda titles: sum(set(titles) <= own for own in watched.values())
    expected = {}
    for size in range(2, 8):
        for titles in itertools.combinations([f"C{c}" for c in range(7)], size):
            if share(titles) >= 12:
                expected[titles] = (share(titles), round(share(titles) / 150 / math.prod(share([t]) / 150 for t in titles), 9))
    assert len(expected) > 10 and {tuple(r.titles): (r.viewers, round(r.lift, 9)) for r in found.collect()} == expected
    assert watched_together(spark.createDataFrame([], "user_id string, content_id string")).count() == 0


def every_cut(series):
    """The best breaks by trying all cuts; ties go to fewer breaks, then to the earliest last one."""
    n, penalty = len(series), 3 * math.log(len(series)) * np.mean(np.diff(series) ** 2) / 2
    options = []
    for k in range(n // 7):
        for at in itertools.combinations(range(7, n - 6), k):
            edges = [0, *at, n]
            if all(b - a >= 7 for a, b in zip(edges, edges[1:])):
                cost = sum(((series[a:b] - series[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * k
                options.append((round(cost, 6), k, at[::-1]))
    return list(min(options)[2][::-1])


def test_breaks_equal_trying_all_cuts():
    rng, found = np.random.default_rng(11), 0
    for trial in range(40):
        levels = np.repeat(rng.integers(0, 12, 4), rng.integers(6, 11, 4))
        series = (levels + rng.integers(0, 3, len(levels))).astype(float)
        assert best_breaks(series) == every_cut(series), trial
        found += len(best_breaks(series))
    assert found > 20 and best_breaks(np.ones(30)) == [] and best_breaks(np.ones(1)) == []


def test_a_title_that_moves_to_another_level(spark):
    days = [("C1", T0 + dt.timedelta(d), k) for d in range(14) for k in range(1 if d < 7 else 9)] + [("C2", T0 + dt.timedelta(d), 0) for d in range(14)]
    found = trend_breaks(spark.createDataFrame(days, "content_id string, event_timestamp timestamp, k int")).collect()
    assert [tuple(r) for r in found] == [("C1", dt.date(2026, 1, 8), 1.0, 9.0)]


def test_weekday_forecasts(spark):
    week = np.array([100.0, 110, 90, 120, 150, 300, 280])
    exact = forecast_series(np.tile(week, 8)[:52])
    assert np.allclose(exact["predicted_watch_seconds"], np.tile(week, 9)[52:59]) and exact["backtest_error"] < 1e-6 < exact["line_error"]
    rng = np.random.default_rng(1)
    held, total = 0, 0
    for _ in range(60):
        y = np.tile(week, 14) + rng.normal(0, 20, 98)
        made = forecast_series(y[:91])
        assert made["backtest_error"] < made["line_error"]
        held += ((made["lower_bound"] <= y[91:]) & (y[91:] <= made["upper_bound"])).sum()
        total += 7
    assert 0.72 < held / total < 0.88
    mart = spark.createDataFrame([(dt.date(2026, 1, 1), "A", "TV", 10.0), (dt.date(2026, 1, 3), "B", "TV", 20.0)], "full_date date, genre string, device_name string, total_watch_seconds double")
    short = seasonal_forecast(mart).where("value = 'A'").orderBy("forecast_date").collect()
    assert [r.forecast_date.day for r in short] == list(range(4, 11)) and short[0].backtest_error is None and abs(short[0].predicted_watch_seconds - 10 / 3) < 1e-9


def test_the_band_of_a_straight_series_has_no_width(spark):
    days = [(T0.date() + dt.timedelta(d), "A", "TV", 1e7 + 12345.67 * d) for d in range(60)]
    made = forecast_backtest(spark.createDataFrame(days, "full_date date, genre string, device_name string, total_watch_seconds double"))
    assert made.where("upper_bound - lower_bound > 0.0005 or abs_error > 0.001 and origin_date > '2026-01-01'").count() == 0
