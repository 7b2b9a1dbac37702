"""Values beyond the usual: they must neither stop a job nor change a result."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import feeds
from reelmetrics.functions.parse import flag_from_double, parse_number
from reelmetrics.functions.scores import digit_score
from reelmetrics.operators import cleaning, reports, timeseries
from reelmetrics.operators.approx import approx_watch_quantiles
from reelmetrics.operators.quality import recent_runs
from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.loader import StreamLoader, stream_metrics
from test_streaming import T0, _store, _view


def test_ids_of_any_length_have_a_score(spark):
    ids = ["U" + "7" * 40, "guest-x", "U00000000123", "9" * 100]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", digit_score("id").alias("s")).collect()
    assert {r.id: r.s for r in rows} == {i: int("0" + "".join(filter(str.isdigit, i))) * 37 % 101 / 100 for i in ids}


def test_numbers_just_over_a_limit_and_huge_ones(spark):
    row = spark.createDataFrame([("21600.00000000001", "1" + "0" * 40, "-1e30")], "a string, b string, c string")
    assert row.select(parse_number("a") > 21600, parse_number("b") > 21600, parse_number("c") < 0).first() == (True, True, True)


def test_odd_flags_are_null(spark):
    rows = spark.createDataFrame([(1e12,), (1.0,), (0.0,), (float("nan"),), (0.5,), (None,)], "f double")
    assert [r[0] for r in rows.select(flag_from_double("f")).collect()] == [None, 1, 0, None, None, None]


def test_a_viral_title_is_reported(spark):
    rows = [("C1", 20260101 + day, k) for day, n in enumerate((1, 1, 1, 1, 1, 1, 2, 90_000)) for k in range(n)]
    surges = timeseries.content_surges(spark.createDataFrame(rows, "content_id string, date_key int, k int")).collect()
    assert [r.view_count for r in surges] == [90_000] and surges[0].z_score > 200_000


def test_offsets_that_restart_in_each_partition(spark):
    payloads = [(0, 5, _view("V100")), (1, 5, _view("V200")), (2, 1, _view("V100")), (1, 6, None), (0, 6, None)]
    messages = spark.createDataFrame([(o, "views", p, None, text, T0) for p, o, text in payloads], MESSAGE_SCHEMA)
    store = _store(spark)
    for _ in range(2):  # the second time is a replay
        StreamLoader(store).process(messages, 0)
    stored = [r.event_id for r in store.read("fact_view").collect()]
    assert sorted(stored) == ["V1", "V100", "V200"] and store.read("dead_letters").count() == 2
    assert stream_metrics(store).first().asDict() == {"topic": "views", "messages": 5, "loaded": 2, "duplicates_skipped": 1, "dead_lettered": 2}


def test_store_keeps_one_row_per_key_and_appends_to_new_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = lambda *keys: spark.createDataFrame([(k, "x") for k in keys], "k int, v string")
    assert store.insert_ignore("t", rows(1, 1, 2), ["k"]) == 2
    store.replace("t", rows(7))
    assert store.insert_ignore("t", rows(7, 8), ["k"]) == 1
    assert sorted(r.k for r in store.read("t").collect()) == [7, 8]
    assert store.register_views(["t"], "v_") == ["v_t"] and spark.sql("SELECT count(*) FROM v_t").first()[0] == 2


def test_title_trend(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [("C1", day, 10.0), ("C1", day + dt.timedelta(1), 20.0), ("C1", day + dt.timedelta(3), 40.0), ("C2", day, 5.0)]
    found = timeseries.title_trends(spark.createDataFrame(rows, "content_id string, event_timestamp timestamp, watch_seconds double"))
    assert [tuple(round(x, 6) for x in tuple(r)[3:]) for r in found.orderBy("content_id").collect()] == [(3, 10, 10, 0), (1, 5, 0, 0)]


def test_cohorts_and_ad_frequency(spark):
    monday = dt.datetime(2026, 1, 5)
    views = [("U1", monday), ("U1", monday + dt.timedelta(15)), ("U2", monday + dt.timedelta(6)), ("U3", monday + dt.timedelta(7))]
    found = reports.cohort_retention(spark.createDataFrame(views, "user_id string, event_timestamp timestamp"))
    assert sorted((r.cohort_week.day, r.weeks_since, r.cohort_users, r.active_users, float(r.retention_rate)) for r in found.collect()) == [
        (5, 0, 2, 2, 1.0), (5, 2, 2, 1, 0.5), (12, 0, 1, 1, 1.0)]
    ads = [("A1", "U1", 1, 0), ("A2", "U1", 1, 1), ("A3", "U2", 1, None), ("A4", "U2", 0, 0)]
    table = spark.createDataFrame(ads, "ad_event_id string, user_id string, impression int, click int").select(
        "*", F.lit("CMP-1").alias("campaign_id"), F.lit(monday).alias("event_timestamp"))
    assert sorted(tuple(r)[1:4] for r in reports.ad_frequency(table).collect()) == [(1, 2, 0), (2, 1, 1)]


def test_replaced_versions_go_after_their_time(spark):
    root = tempfile.mkdtemp(prefix="store-")
    other = TableStore(spark, root)
    other.replace("t", spark.range(1))
    store = TableStore(spark, root, keep_replaced_s=0)
    for n in (2, 3, 4):
        store.replace("t", spark.range(n).withColumn("v", F.lit(1)), ["id"])
    assert store.read("t").count() == 4
    assert len(store._versions("t")) == 2  # what another run has written stays
    assert len(TableStore(spark, root)._versions("t")) == 2


def test_quantiles_and_ad_anomalies_and_audit_columns(spark):
    rows = [("A", float(k)) for k in range(1001)] + [("B", 7.0)]
    found = {r.genre: r for r in approx_watch_quantiles(spark.createDataFrame(rows, "genre string, watch_seconds double")).collect()}
    assert found["A"].n == 1001 and abs(found["A"].p50 - 500) < 25 and abs(found["A"].p90 - 900) < 25 and found["B"].p99 == 7.0

    day = dt.date(2026, 1, 1)
    ads = [("CMP-1", day + dt.timedelta(d), 1000, 1000, 10 + d % 2 if d < 9 else 400) for d in range(10)]
    mart = spark.createDataFrame(ads, "campaign_id string, full_date date, ad_opportunities long, impressions long, clicks long").select(
        "*", (F.col("impressions") / F.col("ad_opportunities")).cast("decimal(10,4)").alias("ad_fill_rate"),
        (F.col("clicks") / F.col("impressions")).cast("decimal(10,4)").alias("ctr"))
    flagged = timeseries.ad_anomalies(mart).collect()
    assert [r.detected_date for r in flagged] == [day + dt.timedelta(9)]

    at = dt.datetime(2026, 1, 2, 3, 4, 5)
    raw = feeds(spark, users_raw=[("U1", "Free", "North", "TV", 1)])
    user = cleaning.clean_table(cleaning.annotate_all(raw).tables["users_raw"], "users_raw", at).first()
    assert (user.source_file, user.ingested_at) == ("users_raw", at)


def test_recent_runs_are_the_latest_by_id(spark):
    log = spark.createDataFrame([(k * 7 % 30, "d", f"t{k}", "success", None, dt.datetime(2026, 1, 1)) for k in range(30)],
                                "id long, dag_id string, task_id string, status string, message string, logged_at timestamp")
    assert [(r.position, r.id) for r in recent_runs(log).collect()] == [(k + 1, 29 - k) for k in range(10)]
