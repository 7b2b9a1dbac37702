"""Quality checks, constraints, mart tests, dimensions and alert rules on small made-up rows that break them."""

import datetime as dt
from decimal import Decimal

from helpers import CONTENT, USERS, partial_warehouse, values, warehouse
from reelmetrics.operators import marts, quality
from reelmetrics.operators.warehouse import calendar, check_constraints, dim_values
from reelmetrics.streaming.decode import decode_messages
from reelmetrics.streaming.publisher import encode_events

DAY = dt.date(2026, 1, 2)


def test_quality_checks_find_each_fault(spark):
    noon = dt.datetime(2026, 1, 1, 12)
    views = [("V1", "U1", Decimal(10), noon), ("V1", "U1", Decimal(30000), noon), ("V2", "U9", None, noon), ("V3", "U2", Decimal(5), noon)]
    wh = partial_warehouse(
        fact_view=spark.createDataFrame(views, "event_id string, user_id string, watch_seconds decimal(10,2), event_timestamp timestamp"),
        dim_user=spark.createDataFrame([("U1",), ("U2",), ("U2",)], "user_id string"),
        fact_ad=spark.createDataFrame([("X", 0, 1), ("Y", None, 1), ("X", 1, 1)], "campaign_id string, impression int, click int"),
        dim_campaign=spark.createDataFrame([("X",)], "campaign_id string"))
    as_of = dt.datetime(2026, 1, 3)
    log = spark.createDataFrame([("failed", dt.datetime(2026, 1, 2, 1)), ("failed", noon), ("success", as_of)], "status string, logged_at timestamp")
    checks = quality.data_quality_checks(wh, log, spark.range(3), as_of)
    assert [(r.category, r.value, r.status) for r in checks.collect()] == [
        ("volume", 4, "fail"), ("null", 25, "warn"), ("duplicate", 1, "fail"), ("uniqueness", 1, "fail"), ("referential", 1, "fail"),
        ("referential", 1, "fail"), ("range", 1, "fail"), ("business_rule", 2, "fail"), ("freshness", 36, "warn"), ("pipeline", 1, "fail"), ("streaming", 3, "warn")]
    missing = quality.data_quality_checks(wh, None, None, as_of).where("category in ('pipeline', 'streaming')")
    assert [(r.value, r.status) for r in missing.collect()] == [(None, "warn"), (None, "warn")]
    assert values(quality.quality_summary(checks)) == [(0, 3, 8, "fail")]
    assert values(quality.quality_summary(checks.where("status = 'warn'"))) == [(0, 3, 0, "warn")]
    assert sorted(values(quality.table_row_counts({"a": spark.range(2), "b": spark.range(0)}))) == [("a", 2), ("b", 0)]


def test_constraints_name_what_is_violated(spark):
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT, views_raw=[("V1", "U1", "C1", "play", "9", "2026-01-01 10:00:00", 1)])
    broken = lambda: {(r.table_name, r.constraint_type, r.column_name): r.violations for r in check_constraints(wh).where("violations > 0").collect()}
    assert broken() == {}
    wh.fact_view = wh.fact_view.unionByName(wh.fact_view).selectExpr("* except (event_type)", "repeat('x', 21) as event_type")
    wh.dim_content = wh.dim_content.where("content_id <> 'C1'")
    assert broken() == {("fact_view", "unique", "event_id"): 1, ("fact_view", "max_length", "event_type"): 2, ("fact_view", "foreign_key", "content_key"): 2}


def test_mart_tests_fail_on_bad_rows(spark):
    days = spark.createDataFrame([(DAY, "U1", 20260102, Decimal(1)), (DAY, None, 20260102, Decimal(1))], "full_date date, user_id string, date_key int, total_watch_seconds decimal(20,2)")
    tables = {
        "mart_watch_time": days, "mart_engagement_daily": days, "mart_retention": days.selectExpr("full_date", "1 as active_users"), "mart_subscriber_growth": days.limit(1),
        "mart_content_performance": days.selectExpr("user_id as content_id"), "mart_completion_rate": days.selectExpr("full_date", "'Drama' as genre", "1.5 as avg_completion_rate").limit(1),
        "mart_ad_performance": days.selectExpr("full_date", "'X' as campaign_id", "0.5 as ad_fill_rate", "-0.1 as ctr").limit(1)}
    failed = marts.quality_gate(tables).where("status = 'fail'").select("test_name", "mart", "column_name", "failures").collect()
    assert {tuple(r) for r in failed} == {
        ("not_null", "mart_content_performance", "content_id", 1), ("not_null", "mart_engagement_daily", "user_id", 1),
        ("unique", "mart_retention", "full_date", 1), (marts.RANGE_TEST, None, None, 2)}


def test_dimensions(spark):
    saturday = dt.date(2026, 2, 28)
    assert values(calendar(spark.createDataFrame([(saturday,)], "full_date date"))) == [
        (20260228, saturday, 2026, 1, 2, "February", 28, 5, "Saturday", True)]
    devices = spark.createDataFrame([("TV",), ("Web",), ("TV",), (None,)], "device string")
    first, again = ({r.device_name: r.device_key for r in dim_values(d, "device", "device_name", "device_key").collect()} for d in (devices, devices.limit(1)))
    assert set(first) == {"TV", "Web"} and first["TV"] == again["TV"] != first["Web"]


def test_published_events_decode_to_the_same_values(spark):
    when = dt.datetime(2026, 1, 2, 3, 4, 5)
    views = spark.createDataFrame([("V1", "U1", "C1", "play", Decimal("1.50"), when), ("V2", "U1", "C1", "play", None, when)],
                                  "event_id string, user_id string, content_id string, event_type string, watch_seconds decimal(10,2), timestamp timestamp")
    ads = spark.createDataFrame([("A1", "U1", "C1", "X", 1, 0, when)], "ad_event_id string, user_id string, content_id string, campaign_id string, impression int, click int, timestamp timestamp")
    messages = encode_events(views, ads).withColumnRenamed("value", "payload")
    decoded = decode_messages(messages).select("key", "event_id", "event_type", "watch_seconds", "campaign_id", "impression", "click", "event_time")
    assert sorted(values(decoded)) == [
        ("A1", "A1", None, None, "X", 1, 0, when), ("V1", "V1", "play", Decimal("1.50"), None, None, None, when), ("V2", "V2", "play", None, None, None, None, when)]
