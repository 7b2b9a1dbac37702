from decimal import Decimal

from pyspark.sql import functions as F

from reelmetrics.operators import cleaning
from reelmetrics.sources.feeds import Feeds, feed_schema


def _feeds(spark, **tables):
    defaults = {name: [] for name in ["users_raw", "content_raw", "views_raw", "ads_raw", "subscriptions_raw",
                                       "support_raw"]}
    defaults.update(tables)
    return Feeds(*(spark.createDataFrame(rows, feed_schema(name)) for name, rows in defaults.items()))


USERS = [("U1", "premium", " nORTH ", "smart tv", 1), ("U2", None, "Mars", "Console", 2),
         ("U1", "Free", "South", "TV", 3), ("NA", "Free", "South", "TV", 4), ("  ", "Free", "South", "TV", 5)]
CONTENT = [("C1", " Drama ", "Animé", "2025-01-01", "10", 1), ("C2", "drama", None, "2026-02-30", "20", 2),
           ("C3", "", "en", "TBD", "-5", 3), ("C4", "x", "en", "2024-12-31", "90 min", 4)]


def test_users_first_line_wins_and_canonical_values(spark):
    ann = cleaning.annotate_all(_feeds(spark, users_raw=USERS))
    users = {r.user_id: r for r in cleaning.clean_table(ann.tables["users_raw"], "users_raw").collect()}
    assert set(users) == {"U1", "U2"}
    assert (users["U1"].region, users["U1"].device, users["U1"].subscription_type) == ("North", "Smart TV", "Premium")
    assert (users["U2"].region, users["U2"].subscription_type) == ("Mars", "Unknown")
    reasons = {r.line_no: r.reason for r in cleaning.rejected_lines(ann).collect()}
    assert reasons == {3: "duplicate", 4: "null_key", 5: "duplicate"}


def test_content_median_fill(spark):
    ann = cleaning.annotate_all(_feeds(spark, content_raw=CONTENT))
    rows = {r.content_id: r for r in cleaning.clean_table(ann.tables["content_raw"], "content_raw").collect()}
    assert [rows[c].duration for c in ["C1", "C2", "C3", "C4"]] == [Decimal("10.00"), Decimal("20.00"),
                                                                   Decimal("15.00"), Decimal("15.00")]
    assert rows["C1"].genre == "Drama" and rows["C3"].genre == "Unknown" and rows["C2"].language == "Unknown"
    assert rows["C2"].release_date is None and str(rows["C1"].release_date) == "2025-01-01"


def test_views_orphans_and_watch_time(spark):
    views = [("V1", "U9", "C1", "play", "10", "2026-01-01 00:00:00", 1),
             ("V1", "U1", "C1", "play", "10", "2026-01-01 00:00:00", 2),
             ("V2", "U1", "C1", " PAUSE ", "-1", "2026-01-01T01:00:00Z", 3),
             ("V3", "U1", "C1", None, "21600", "2026-01-01 02:00:00", 4),
             ("V4", "U1", "C1", "seek", "21601", "2026-01-01 03:00:00", 5),
             ("V5", "U1", "C1", "play", "abc", "yesterday", 6),
             ("V6", "U1", "C9", "play", "0", "2026-01-01 04:00:00", 7)]
    ann = cleaning.annotate_all(_feeds(spark, users_raw=USERS, content_raw=CONTENT, views_raw=views))
    clean = {r.event_id: r for r in cleaning.clean_table(ann.tables["views_raw"], "views_raw").collect()}
    assert set(clean) == {"V2", "V3", "V4"}
    assert (clean["V2"].event_type, clean["V2"].watch_seconds) == ("pause", None)
    assert (clean["V3"].event_type, clean["V3"].watch_seconds) == ("unknown", Decimal("21600.00"))
    assert (clean["V4"].event_type, clean["V4"].watch_seconds) == ("seek", None)
    reasons = {r.line_no: r.reason for r in cleaning.rejected_lines(ann).where(F.col("feed") == "views_raw").collect()}
    assert reasons == {1: "orphan_user", 2: "duplicate", 6: "bad_time", 7: "orphan_content"}
    report = {(r.feed, r.rule): r.row_count for r in cleaning.cleaning_report(ann).collect()}
    assert report[("views_raw", "raw_rows")] == 7
    assert report[("views_raw", "clean_rows")] == 3
    assert report[("views_raw", "null_watch_seconds")] == 2
    assert report[("views_raw", "orphan_user")] == 1 and report[("views_raw", "orphan_content")] == 1


def test_ads_flags_and_click_repair(spark):
    ads = [("A1", "U1", "C1", " CMP-007", "0", "1", "2026-01-01 00:00:00", 1),
           ("A2", "U1", "C1", None, None, "clicked", "2026-01-01 00:00:00", 2),
           ("A3", "U1", "C1", "NA", "2", "Clicked", "2026-01-01 00:00:00", 3),
           ("A4", "U1", "C1", "CMP-1", " YES ", "no", "2026-01-01 00:00:00", 4),
           ("A5", "U1", "C1", "CMP-1", "1.0", "maybe", "2026-01-01 00:00:00", 5)]
    ann = cleaning.annotate_all(_feeds(spark, users_raw=USERS, content_raw=CONTENT, ads_raw=ads))
    rows = {r.ad_event_id: r for r in cleaning.clean_table(ann.tables["ads_raw"], "ads_raw").collect()}
    assert [(rows[a].impression, rows[a].click) for a in ["A1", "A2", "A3", "A4", "A5"]] == [
        (1, 1), (1, 1), (1, 1), (1, 0), (None, None)]
    assert [rows[a].campaign_id for a in ["A1", "A2", "A3"]] == [" CMP-007", "UNKNOWN", "UNKNOWN"]
    report = {(r.feed, r.rule): r.row_count for r in cleaning.cleaning_report(ann).collect()}
    assert report[("ads_raw", "click_repaired")] == 3


def test_subscription_vocabularies(spark):
    subs = [("S1", "U1", " prem ", "ACTIVE ", "2025-01-01", 1), ("S2", "U1", "GOLD", "frozen", "junk", 2),
            ("S3", "U2", "Trial", None, "2025-02-01", 3), ("S4", "U9", "Basic", "active", "2025-01-01", 4)]
    ann = cleaning.annotate_all(_feeds(spark, users_raw=USERS, subscriptions_raw=subs))
    rows = {r.subscription_id: r for r in
            cleaning.clean_table(ann.tables["subscriptions_raw"], "subscriptions_raw").collect()}
    assert set(rows) == {"S1", "S2", "S3"}
    assert [(rows[s].plan, rows[s].status) for s in ["S1", "S2", "S3"]] == [
        ("Premium", "active"), ("Premium", "unknown"), ("Trial", "unknown")]
    assert rows["S2"].start_date is None


def _join_columns(plan) -> set[str]:
    """Names of all columns that come out of a join of a query plan."""
    children = plan.children()
    names = {plan.output().apply(i).name() for i in range(plan.output().size())} if plan.nodeName() == "Join" else set()
    return names.union(*(_join_columns(children.apply(i)) for i in range(children.size())))


def test_joins_carry_no_text_that_the_report_only_counts(spark):
    ann = cleaning.annotate_all(_feeds(spark))
    for feed, text in (("views_raw", {"event_id", "event_type", "timestamp"}), ("ads_raw", {"ad_event_id", "campaign_id", "timestamp"})):
        plan = ann.tables[feed].select("reason")._jdf.queryExecution().optimizedPlan()
        assert not _join_columns(plan) & text
