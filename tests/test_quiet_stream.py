"""Reports of the stream over an export whose message folder is still empty. All rows are made up."""

import pytest

from helpers import CONTENT, USERS
from reelmetrics.plans import queries
from reelmetrics.sources.feeds import FEED_COLUMNS, RUN_LOG_SCHEMA, feed_schema


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("export")
    rows = {"users_raw": USERS, "content_raw": CONTENT, "views_raw": [("V1", "U1", "C1", "play", "5", "2026-01-01 00:00:00", 1)],
            "ads_raw": [("A1", "U1", "C1", "CMP-X", "1", "0", "2026-01-01 00:00:00", 1)]}
    for feed in FEED_COLUMNS:
        spark.createDataFrame(rows.get(feed, []), feed_schema(feed)).write.parquet(str(folder / f"{feed}.parquet"))
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.parquet(str(folder / "run_log.parquet"))
    (folder / "feed_messages.parquet").mkdir()
    return str(folder)


def test_loader_reports_that_nothing_was_added(spark, export):
    added = {r["table_name"]: r["rows_added"] for r in queries.stream_loader(spark, export).collect()}
    assert added == {"fact_view": 0, "fact_ad": 0, "dim_date": 0, "dead_letters": 0}


def test_quality_summary_counts_no_dead_letters(spark, export):
    verdict = queries.quality_summary(spark, export).first()
    assert verdict["pass_count"] + verdict["warn_count"] + verdict["fail_count"] == 11
