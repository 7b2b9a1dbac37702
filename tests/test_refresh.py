import os

import pytest
from pyspark.sql import functions as F

from helpers import CONTENT, USERS, feeds
from reelmetrics.operators import marts
from reelmetrics.plans import jobs
from reelmetrics.session import shared_dir
from reelmetrics.sources.store import TableStore


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_failed_gate_stops_models_and_alerts(spark, monkeypatch):
    store = TableStore(spark, shared_dir(spark, "gate-test"))
    given = feeds(spark, users_raw=USERS, content_raw=CONTENT, views_raw=[("V1", "U1", "C1", "play", "5", "2026-01-01 00:00:00", 1)])
    gate = marts.quality_gate
    monkeypatch.setattr(marts, "quality_gate", lambda stored: gate(stored).withColumn("status", F.lit("fail")))
    with pytest.raises(jobs.GateFailure):
        jobs.refresh_warehouse(spark, given, store)
    assert store.exists("mart_watch_time") and not store.exists(jobs.CHURN_SCORES) and not store.exists(jobs.ALERTS)
    assert store.read(jobs.RUN_LOG).where("status = 'failed'").count() == 1


def test_violation_blocks_the_load(spark):
    store = TableStore(spark, shared_dir(spark, "violation-test"))
    jobs.bronze_to_silver(spark, feeds(spark, users_raw=[("U" * 51, "Free", "North", "TV", 1)], content_raw=CONTENT), store)
    with pytest.raises(jobs.ConstraintViolation, match="max_length"):
        jobs.load_warehouse(spark, store)
    assert not store.exists("dim_user") and not store.exists("fact_view")
