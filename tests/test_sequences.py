import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelmetrics.operators.sequences import subscription_history, title_successors, up_next
from reelmetrics.sources.feeds import feed_schema


def _versions(lines):
    """Versions by hand: (id, version) -> state, first line, next version's first line."""
    by_id, out = defaultdict(list), {}
    for sid, user, plan, status, start, line in lines:
        by_id[sid].append((line, (user, plan.strip().title(), status.strip().lower(), start and dt.date.fromisoformat(start))))
    for sid, rows in by_id.items():
        rows.sort()
        starts = [r for i, r in enumerate(rows) if i == 0 or r[1] != rows[i - 1][1]]
        for i, (line, state) in enumerate(starts):
            out[sid, i + 1] = (*state, line, starts[i + 1][0] if i + 1 < len(starts) else None)
    return out


def test_history_matches_plain_reading_in_any_chunk_size(spark):
    rng = random.Random(3)
    lines = [(rng.choice(["S1", "S1", "S2", "S3"]), rng.choice(["U1", "U1", "U1", "U2"]), rng.choice(["Basic", " BASIC ", "family"]),
              rng.choice(["active", "Active "]), rng.choice(["2026-01-05", None]), i * 3) for i in range(150)]
    other = [("S1", "U9", "Basic", "active", None, 1), (None, "U1", "Basic", "active", None, 2), ("S4", None, "Basic", "active", None, 4)]
    raw = spark.createDataFrame(lines + other, feed_schema("subscriptions_raw"))
    users = spark.createDataFrame([("U1",), ("U2",)], "user_id string")
    for chunk_lines in (10, 100_000):
        rows = subscription_history(raw, users, chunk_lines).collect()
        got = {(r.subscription_id, r.version): (r.user_id, r.plan, r.status, r.start_date, r.from_line, r.to_line) for r in rows}
        assert len(rows) == len(got) and got == _versions(lines)
        assert all(r.is_current == (r.to_line is None) for r in rows)


def test_recommendations_match_brute_force(spark):
    rng = random.Random(5)
    views = [(f"V{i:04d}", f"U{rng.randint(1, 12)}", f"C{rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 8])}",
              dt.datetime(2026, 1, 1) + dt.timedelta(minutes=30 * rng.randint(0, 200))) for i in range(130)]
    df = spark.createDataFrame(views, "event_id string, user_id string, content_id string, event_timestamp timestamp")
    titles, moved = defaultdict(list), set()
    for _, user, title, _ in sorted(views, key=lambda v: (v[3], v[0])):
        if titles[user] and titles[user][-1] != title:
            moved.add((user, titles[user][-1], title))
        titles[user].append(title)
    movers = Counter((a, b) for _, a, b in moved)
    expected = set()
    for user, seen in titles.items():
        best = sorted((-n, b) for (a, b), n in movers.items() if a == seen[-1])[:3]
        unseen = [(b, -n) for n, b in best if b not in seen]
        expected |= {(user, i + 1, b, seen[-1], n) for i, (b, n) in enumerate(unseen)}
    got = {tuple(r) for r in up_next(df, title_successors(df, most=3)).collect()}
    assert expected and got == expected
    assert up_next(df.limit(0), title_successors(df.limit(0))).count() == 0
