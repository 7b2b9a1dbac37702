"""Bronze to silver: typed, deduplicated, referentially clean feeds.

Each feed is first *annotated*: every raw line keeps its ``line_no``, gets its
parsed values and a ``reason`` that is null for kept lines and otherwise the
first rule that drops it ('duplicate', 'null_key', 'orphan_user',
'orphan_content', 'bad_time').  The cleaned table, the quarantine and the
cleaning report are three projections of that one plan, so they always agree.

Keep-first deduplication is an aggregate (``min(line_no)`` per key) joined back
on the unique ``line_no``.  Unlike a window over the key, the aggregate combines
map-side, so a hot key (all blank ids together, say) never lands whole in one
task.

Cells are parsed before any join.  A step that needs only some of the values, or
only whether they are valid, then shuffles no text for the others.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.parse import parse_date, parse_flag, parse_number, parse_time
from reelmetrics.functions.text import (blank_key, canonical, is_blank, lower_or_default, mapped,
                                         stripped_or_default)
from reelmetrics.sources.feeds import FEED_KEYS, Feeds

# Canonical spellings of the profile vocabularies.
REGIONS = ["North", "South", "East", "West", "Central"]
DEVICES = ["Mobile", "TV", "Smart TV", "Tablet", "Web"]
SUBSCRIPTION_TYPES = ["Free", "Basic", "Premium", "Family"]
# Plan names and their aliases, by upper-cased spelling.
PLAN_ALIASES = {"BASIC": "Basic", "STANDARD": "Standard", "PREMIUM": "Premium", "FAMILY": "Family",
                "PREM": "Premium", "GOLD": "Premium"}
# The closed subscription status vocabulary.
STATUSES = {"ACTIVE": "active", "CANCELLED": "cancelled", "EXPIRED": "expired", "PAUSED": "paused",
            "UNKNOWN": "unknown"}
# Flag tokens, compared after stripping and lower-casing.
IMPRESSION_TRUE = ["1", "yes"]
CLICK_TRUE = ["1", "yes", "clicked"]
FLAG_FALSE = ["0", "no"]
MAX_WATCH_SECONDS = 21600
DEFAULT_CAMPAIGN = "UNKNOWN"

REASONS = ["duplicate", "null_key", "orphan_user", "orphan_content", "bad_time"]


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def flag_first_lines(raw: DataFrame, key: str, parsed: DataFrame) -> DataFrame:
    """``parsed``, a projection of ``raw``, with ``_first``: the line has the lowest line_no of its key; all blank keys are one key."""
    firsts = (raw.select(blank_key(key).alias("_k"), "line_no")
              .groupBy("_k").agg(F.min("line_no").alias("line_no"))
              .select("line_no", F.lit(True).alias("_first")))
    return (parsed.join(firsts, on="line_no", how="left")
            .withColumn("_first", F.coalesce(F.col("_first"), F.lit(False))))


def flag_known(df: DataFrame, col: str, parent_ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` is one of ``parent_ids`` (exact text; null never matches), which are unique.

    Nothing aggregates before the join, so Spark can split the partition of a hot user or title between tasks.
    """
    known = parent_ids.select(F.col(parent_ids.columns[0]).alias(col), F.lit(True).alias(flag))
    return (df.join(known, on=col, how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _reason(*checks: tuple[str, Column]) -> Column:
    expr = None
    for name, failed in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def _audit(df: DataFrame, feed: str, ingested_at: _dt.datetime) -> DataFrame:
    return df.withColumn("source_file", F.lit(feed)).withColumn("ingested_at", F.lit(ingested_at).cast("timestamp"))


def _annotated(df: DataFrame, key: str) -> DataFrame:
    """Replace the flags of a feed's lines by ``reason``, and by ``_orphan_user`` and ``_orphan_content`` for lines that are
    neither duplicate nor without key."""
    failed = {"duplicate": ~F.col("_first"), "null_key": F.col("_blank")}
    orphans = []
    for reason, known in (("orphan_user", "_user_ok"), ("orphan_content", "_content_ok")):
        if known in df.columns:
            failed[reason] = ~F.col(known)
            orphans.append((F.col("_first") & ~F.col("_blank") & ~F.col(known)).alias(f"_{reason}"))
    if "_bad_time" in df.columns:
        failed["bad_time"] = F.col("_bad_time")
    flags = ("line_no", "_first", "_blank", "_user_ok", "_content_ok", "_bad_time")
    return df.select("line_no", F.col(key).alias("_record_key"), *[c for c in df.columns if c not in flags], *orphans,
                     _reason(*failed.items()).alias("reason"))


def annotate_users(raw: DataFrame) -> DataFrame:
    parsed = raw.select(
        "line_no", "user_id",
        canonical("subscription_type", SUBSCRIPTION_TYPES, "Unknown").alias("subscription_type"),
        canonical("region", REGIONS, "Unknown").alias("region"),
        canonical("device", DEVICES, "Unknown").alias("device"),
        is_blank("user_id").alias("_blank"),
    )
    return _annotated(flag_first_lines(raw, "user_id", parsed), "user_id")


def annotate_content(raw: DataFrame) -> DataFrame:
    duration = parse_number("duration")
    parsed = raw.select(
        "line_no", "content_id",
        stripped_or_default("genre", "Unknown").alias("genre"),
        stripped_or_default("language", "Unknown").alias("language"),
        parse_date("release_date").alias("release_date"),
        F.when(duration >= 0, duration).alias("_duration"),
        is_blank("content_id").alias("_blank"),
    )
    return _annotated(flag_first_lines(raw, "content_id", parsed), "content_id")


def _flag_references(df: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    """Users come last: the rows then lie by user already when a fact takes its user's profile."""
    df = flag_known(df, "content_id", content.select("content_id"), "_content_ok")
    return flag_known(df, "user_id", users.select("user_id"), "_user_ok")


def annotate_views(raw: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    ws = parse_number("watch_seconds")
    ts = parse_time("timestamp")
    parsed = raw.select(
        "line_no", "event_id", "user_id", "content_id",
        lower_or_default("event_type", "unknown").alias("event_type"),
        F.when(ws.between(0, MAX_WATCH_SECONDS), ws).cast("decimal(10,2)").alias("watch_seconds"),
        ts.alias("timestamp"),
        is_blank("event_id").alias("_blank"), ts.isNull().alias("_bad_time"),
    )
    df = _flag_references(flag_first_lines(raw, "event_id", parsed), users, content)
    return _annotated(df, "event_id")


def annotate_ads(raw: DataFrame, users: DataFrame, content: DataFrame) -> DataFrame:
    imp = parse_flag("impression", IMPRESSION_TRUE, FLAG_FALSE)
    click = parse_flag("click", CLICK_TRUE, FLAG_FALSE)
    repaired = (click == 1) & (imp.isNull() | (imp == 0))
    ts = parse_time("timestamp")
    parsed = raw.select(
        "line_no", "ad_event_id", "user_id", "content_id",
        F.when(is_blank("campaign_id"), F.lit(DEFAULT_CAMPAIGN)).otherwise(F.col("campaign_id")).alias("campaign_id"),
        F.when(repaired, F.lit(1)).otherwise(imp).cast("int").alias("impression"),
        click.cast("int").alias("click"),
        ts.alias("timestamp"),
        F.coalesce(repaired, F.lit(False)).alias("_click_repaired"),
        is_blank("ad_event_id").alias("_blank"), ts.isNull().alias("_bad_time"),
    )
    df = _flag_references(flag_first_lines(raw, "ad_event_id", parsed), users, content)
    return _annotated(df, "ad_event_id")


def annotate_subscriptions(raw: DataFrame, users: DataFrame) -> DataFrame:
    parsed = raw.select(
        "line_no", "subscription_id", "user_id",
        mapped("plan", PLAN_ALIASES, "Unknown", keep_unmapped=True).alias("plan"),
        mapped("status", STATUSES, "unknown", keep_unmapped=False).alias("status"),
        parse_date("start_date").alias("start_date"),
        is_blank("subscription_id").alias("_blank"),
    )
    df = flag_known(flag_first_lines(raw, "subscription_id", parsed), "user_id", users.select("user_id"), "_user_ok")
    return _annotated(df, "subscription_id")


def annotate_support(raw: DataFrame, users: DataFrame) -> DataFrame:
    ts = parse_time("created_at")
    parsed = raw.select(
        "line_no", "ticket_id", "user_id",
        stripped_or_default("issue_type", "Unknown").alias("issue_type"),
        ts.alias("created_at"),
        is_blank("ticket_id").alias("_blank"), ts.isNull().alias("_bad_time"),
    )
    df = flag_known(flag_first_lines(raw, "ticket_id", parsed), "user_id", users.select("user_id"), "_user_ok")
    return _annotated(df, "ticket_id")


CLEAN_COLUMNS = {
    "users_raw": ["user_id", "subscription_type", "region", "device"],
    "content_raw": ["content_id", "genre", "language", "release_date", "duration"],
    "views_raw": ["event_id", "user_id", "content_id", "event_type", "watch_seconds", "timestamp"],
    "ads_raw": ["ad_event_id", "user_id", "content_id", "campaign_id", "impression", "click", "timestamp"],
    "subscriptions_raw": ["subscription_id", "user_id", "plan", "status", "start_date"],
    "support_raw": ["ticket_id", "user_id", "issue_type", "created_at"],
}


def fill_median_duration(kept: DataFrame) -> DataFrame:
    """Replace null durations by the exact median of the valid ones; round to 2 places.

    The median is the mean of the two middle values (equal for an odd count),
    found with two discrete percentiles whose partial aggregates combine map-side.
    """
    middle = kept.agg(
        ((F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _duration)").cast("decimal(38,10)")
          + F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _duration DESC)").cast("decimal(38,10)")) / 2)
        .cast("decimal(38,10)")).scalar()
    return kept.withColumn("duration", F.round(F.coalesce(F.col("_duration"), middle), 2).try_cast("decimal(8,2)"))


@dataclass
class Annotated:
    """The annotated plan of every feed, keyed by raw table name."""

    tables: dict[str, DataFrame]

    def kept(self, feed: str) -> DataFrame:
        return self.tables[feed].filter(F.col("reason").isNull())


def clean_table(annotated: DataFrame, feed: str, ingested_at: _dt.datetime | None = None) -> DataFrame:
    """The cleaned rows of one annotated feed with its audit columns."""
    kept = annotated.filter(F.col("reason").isNull())
    if feed == "content_raw":
        kept = fill_median_duration(kept)
    return _audit(kept.select(*CLEAN_COLUMNS[feed]), feed, ingested_at or _now())


def annotate_all(feeds: Feeds, materialize=None, events_too: bool = True) -> Annotated:
    """Annotate the six feeds; events and subscriptions check the cleaned users and titles.

    ``materialize`` (for instance a checkpoint) is applied to each annotated
    feed, so jobs that write several projections of a feed compute it once.
    Without ``events_too`` it is applied to users and titles alone, which the other feeds look up.
    """
    keep = materialize or (lambda df: df)
    users, content = annotate_users(feeds.users), annotate_content(feeds.content)
    if materialize is not None:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=2) as pool:
            users, content = pool.map(materialize, [users, content])
    clean_users = users.filter(F.col("reason").isNull())
    clean_content = content.filter(F.col("reason").isNull())
    events = {
        "views_raw": annotate_views(feeds.views, clean_users, clean_content),
        "ads_raw": annotate_ads(feeds.ads, clean_users, clean_content),
        "subscriptions_raw": annotate_subscriptions(feeds.subscriptions, clean_users),
        "support_raw": annotate_support(feeds.support, clean_users),
    }
    if materialize is not None and events_too:
        from concurrent.futures import ThreadPoolExecutor
        with ThreadPoolExecutor(max_workers=len(events)) as pool:
            events = dict(zip(events, pool.map(keep, events.values())))
    return Annotated({"users_raw": users, "content_raw": content, **events})


def rejected_lines(annotated: Annotated) -> DataFrame:
    """Quarantine: every dropped raw line with its feed, line_no, key text and first reason."""
    parts = [df.filter(F.col("reason").isNotNull())
             .select(F.lit(feed).alias("feed"), "line_no", F.col("_record_key").alias("record_key"), "reason")
             for feed, df in annotated.tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Rules reported per feed, in report order.
REPORT_RULES = {
    "users_raw": ["raw_rows", "duplicates", "null_keys", "clean_rows"],
    "content_raw": ["raw_rows", "duplicates", "null_keys", "bad_duration", "bad_release_date", "clean_rows"],
    "views_raw": ["raw_rows", "duplicates", "null_keys", "orphan_user", "orphan_content", "bad_time",
                  "null_watch_seconds", "clean_rows"],
    "ads_raw": ["raw_rows", "duplicates", "null_keys", "orphan_user", "orphan_content", "bad_time",
                "click_repaired", "clean_rows"],
    "subscriptions_raw": ["raw_rows", "duplicates", "null_keys", "orphan_user", "bad_start_date", "clean_rows"],
    "support_raw": ["raw_rows", "duplicates", "null_keys", "orphan_user", "bad_time", "clean_rows"],
}


def _rule_counts(feed: str) -> dict[str, Column]:
    reason = F.col("reason")
    kept = reason.isNull()
    rules = {
        "raw_rows": F.count(F.lit(1)),
        "duplicates": F.count_if(reason == "duplicate"),
        "null_keys": F.count_if(reason == "null_key"),
        "clean_rows": F.count_if(kept),
        "orphan_user": F.count_if(F.col("_orphan_user")) if feed not in ("users_raw", "content_raw") else None,
        "orphan_content": F.count_if(F.col("_orphan_content")) if feed in ("views_raw", "ads_raw") else None,
        "bad_time": F.count_if(reason == "bad_time"),
        "bad_duration": F.count_if(kept & F.col("_duration").isNull()) if feed == "content_raw" else None,
        "bad_release_date": F.count_if(kept & F.col("release_date").isNull()) if feed == "content_raw" else None,
        "null_watch_seconds": F.count_if(kept & F.col("watch_seconds").isNull()) if feed == "views_raw" else None,
        "click_repaired": F.count_if(kept & F.col("_click_repaired")) if feed == "ads_raw" else None,
        "bad_start_date": F.count_if(kept & F.col("start_date").isNull()) if feed == "subscriptions_raw" else None,
    }
    return {r: rules[r] for r in REPORT_RULES[feed]}


def cleaning_report(annotated: Annotated) -> DataFrame:
    """(feed, rule, row_count) for every feed and rule, zero counts included; one scan per feed."""
    parts = []
    for feed, df in annotated.tables.items():
        counts = _rule_counts(feed)
        wide = df.agg(*[c.cast("long").alias(r) for r, c in counts.items()])
        stack = ", ".join(f"'{r}', `{r}`" for r in counts)
        parts.append(wide.selectExpr(f"'{feed}' AS feed", f"stack({len(counts)}, {stack}) AS (rule, row_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_key(feed: str) -> str:
    return FEED_KEYS[feed]
