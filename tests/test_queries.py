import os

from pyspark.sql import functions as F

from reelmetrics.operators import marts
from reelmetrics.plans import queries as q


def _folder(data_root, sf="sf0.01"):
    return os.path.join(data_root, sf)


def test_sketch_counts_within_error(spark, data_root):
    sf = _folder(data_root)
    daily = q.approx_daily_viewers(spark, sf).join(q.mart_retention(spark, sf), "full_date")
    off = daily.where((F.abs(F.col("approx_viewers") - F.col("active_users")) > 0.05 * F.col("active_users"))
                      | ((F.col("active_users") < 100) & (F.col("approx_viewers") != F.col("active_users"))))
    assert daily.count() > 0 and off.count() == 0
    titles = q.approx_title_reach(spark, sf).join(q.mart_content_performance(spark, sf), "content_id")
    assert titles.where(F.col("approx_unique_viewers") != F.col("unique_viewers")).count() == 0


def test_stream_counts_add_up(spark, data_root):
    rows = q.stream_metrics(spark, _folder(data_root, "sf0.001")).collect()
    assert {r.topic for r in rows} == {"views", "ads"}
    assert all(r.loaded + r.duplicates_skipped + r.dead_lettered == r.messages for r in rows)


def test_rejected_plus_clean_equals_raw(spark, data_root):
    sf = _folder(data_root, "odd")
    report = {(r.feed, r.rule): r.row_count for r in q.cleaning_report(spark, sf).collect()}
    rejected = {r.feed: r.n for r in q.rejected_lines(spark, sf).groupBy("feed").agg(F.count("*").alias("n"))
                .collect()}
    for feed in ["users_raw", "content_raw", "views_raw", "ads_raw", "subscriptions_raw", "support_raw"]:
        assert rejected.get(feed, 0) + report[(feed, "clean_rows")] == report[(feed, "raw_rows")]
