import datetime as dt
import random
from decimal import Decimal

from reelmetrics.operators.sessions import viewing_sessions


def _brute(rows, gap=dt.timedelta(minutes=30)):
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, events in by_user.items():
        events.sort(key=lambda r: (r[3], r[0]))
        current = None
        for r in events:
            if current is None or r[3] - current["end"] > gap or r[2] != current["content"]:
                current = {"first": r[0], "content": r[2], "start": r[3], "end": r[3], "n": 0, "ws": Decimal(0)}
                out[r[0]] = current
            current["end"], current["n"] = r[3], current["n"] + 1
            current["ws"] += r[4] or Decimal(0)
    return {k: (v["content"], v["start"], v["end"], v["n"], v["ws"]) for k, v in out.items()}


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(11)
    rows = []
    base = dt.datetime(2026, 1, 1, 22, 0)
    for user in ["U1", "U2", "U3"]:
        t = base
        for i in range(120):
            t += dt.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 45, 200]))
            content = rng.choice(["C1", "C1", "C1", "C2"])
            ws = None if rng.random() < 0.2 else Decimal(rng.randint(0, 500))
            rows.append((f"{user}-{i:03d}", user, content, t, ws))
    # Two events at the same instant: ties are ordered by event id.
    rows.append(("U1-zzz", "U1", "C1", rows[5][3], Decimal(1)))
    df = spark.createDataFrame(rows, "event_id string, user_id string, content_id string, "
                                     "event_timestamp timestamp, watch_seconds decimal(10,2)")
    got = {r.first_event_id: (r.content_id, r.session_start, r.session_end, r.events, r.watch_seconds)
           for r in viewing_sessions(df).collect()}
    assert got == _brute(rows)
