"""The cleaning report against a plain-Python reading of the cleaning rules, on the odd tables."""

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

from reelmetrics.plans import queries

TOKENS = {"NA", "N/A", "n/a", "null", "NULL", "None", "NaN", "nan"}
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def blank(x):
    return x is None or x.strip() == "" or x.strip() in TOKENS


def number(x):
    if x is None or not NUMBER.fullmatch(x.strip()):
        return None
    return Decimal(x.strip())


def parsed(x, fmt, pattern):
    if x is None or not re.fullmatch(pattern, x.strip()):
        return None
    try:
        return dt.datetime.strptime(x.strip(), fmt)
    except ValueError:
        return None


def time_of(x):
    return (parsed(x, "%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
            or parsed(x, "%Y-%m-%dT%H:%M:%SZ", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z"))


def date_of(x):
    return parsed(x, "%Y-%m-%d", r"\d{4}-\d{2}-\d{2}")


def rows(folder, name):
    return sorted(pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist(), key=lambda r: r["line_no"])


def firsts(lines, key):
    seen, kept, null_first = set(), [], 0
    for r in lines:
        k = None if blank(r[key]) else r[key]
        if k in seen:
            continue
        seen.add(k)
        if k is None:
            null_first = 1
        else:
            kept.append(r)
    return kept, len(lines) - len(kept) - null_first, null_first


def expected_report(folder):
    out = {}
    users = rows(folder, "users_raw")
    kept_users, dup, nk = firsts(users, "user_id")
    out["users_raw"] = {"raw_rows": len(users), "duplicates": dup, "null_keys": nk, "clean_rows": len(kept_users)}
    user_ids = {r["user_id"] for r in kept_users}
    content = rows(folder, "content_raw")
    kept_content, dup, nk = firsts(content, "content_id")
    durations = [number(r["duration"]) for r in kept_content]
    out["content_raw"] = {"raw_rows": len(content), "duplicates": dup, "null_keys": nk,
                          "bad_duration": sum(1 for d in durations if d is None or d < 0),
                          "bad_release_date": sum(1 for r in kept_content if date_of(r["release_date"]) is None),
                          "clean_rows": len(kept_content)}
    content_ids = {r["content_id"] for r in kept_content}
    for feed, key, tcol, needs_content in [("views_raw", "event_id", "timestamp", True),
                                           ("ads_raw", "ad_event_id", "timestamp", True),
                                           ("subscriptions_raw", "subscription_id", None, False),
                                           ("support_raw", "ticket_id", "created_at", False)]:
        lines = rows(folder, feed)
        kept, dup, nk = firsts(lines, key)
        rep = {"raw_rows": len(lines), "duplicates": dup, "null_keys": nk,
               "orphan_user": sum(1 for r in kept if r["user_id"] not in user_ids)}
        ok = [r for r in kept if r["user_id"] in user_ids]
        if needs_content:
            rep["orphan_content"] = sum(1 for r in kept if r["content_id"] not in content_ids)
            ok = [r for r in ok if r["content_id"] in content_ids]
        if tcol:
            rep["bad_time"] = sum(1 for r in ok if time_of(r[tcol]) is None)
            ok = [r for r in ok if time_of(r[tcol]) is not None]
        if feed == "views_raw":
            ws = [number(r["watch_seconds"]) for r in ok]
            rep["null_watch_seconds"] = sum(1 for w in ws if w is None or not (0 <= w <= 21600))
        if feed == "ads_raw":
            def flag(x, yes):
                s = None if x is None else x.strip().lower()
                return 1 if s in yes else 0 if s in ("0", "no") else None
            rep["click_repaired"] = sum(1 for r in ok if flag(r["click"], ("1", "yes", "clicked")) == 1
                                        and flag(r["impression"], ("1", "yes")) in (0, None))
        if feed == "subscriptions_raw":
            rep["bad_start_date"] = sum(1 for r in ok if date_of(r["start_date"]) is None)
        rep["clean_rows"] = len(ok)
        out[feed] = rep
    return out


def test_cleaning_report_matches_plain_python(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = {}
    for r in queries.cleaning_report(spark, folder).collect():
        got.setdefault(r.feed, {})[r.rule] = r.row_count
    assert got == expected_report(folder)
