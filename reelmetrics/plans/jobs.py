"""The batch jobs that write the stored tables.

Each job reads its inputs from the store (or the raw feeds), writes whole
tables, and returns a small summary DataFrame.  Stages share only stored
tables, so each one starts from a short plan and can be rerun on its own.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import fields

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.functions.numeric import surrogate_key
from reelmetrics.functions.scores import digit_score, risk_tier
from reelmetrics.operators import alerts as alert_ops
from reelmetrics.operators import churn, cleaning, marts, timeseries
from reelmetrics.operators.warehouse import (DIMENSIONS, FACT_KEYS, FACTS, FOREIGN_KEYS, PARTITIONING, TABLE_KEYS, Warehouse,
                                             check_constraints, dates_of_facts)
from reelmetrics.plans.context import AS_OF
from reelmetrics.session import ensure_utc, run_concurrently, stored
from reelmetrics.sources.feeds import FEED_COLUMNS, Feeds
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.aggregates import reset_aggregates
from reelmetrics.streaming.loader import index_loaded, reset_stream

# Stored names of the cleaned feeds.
CLEAN_NAMES = {"users_raw": "clean_users", "content_raw": "clean_content", "views_raw": "clean_views",
               "ads_raw": "clean_ads", "subscriptions_raw": "clean_subscriptions", "support_raw": "clean_support"}
QUARANTINE = "rejected_lines"
REPORT = "cleaning_report"
MODEL_DIR = "models/churn_logreg_v1"
CHURN_SCORES = "churn_scores"
ANOMALY_TABLES = {"engagement_anomalies": "engagement_anomalies", "ad_anomalies": "ad_anomalies",
                  "content_surges": "content_surges"}
FORECAST = "watch_time_forecast"
ALERTS = "alerts"
OUTBOX = "notification_outbox"
RUN_LOG = "pipeline_run_log"
GATE = "mart_quality_gate"


class ConstraintViolation(RuntimeError):
    """Raised when the warehouse constraints fail before a write."""


class GateFailure(RuntimeError):
    """Raised when the mart tests fail, which stops models and alerts."""


def _summary(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    schema = T.StructType([T.StructField(name_col, T.StringType()), T.StructField(count_col, T.LongType())])
    return spark.createDataFrame(rows, schema)


def bronze_to_silver(spark: SparkSession, feeds: Feeds, store: TableStore,
                     ingested_at: _dt.datetime | None = None) -> DataFrame:
    """Clean the six feeds, write six cleaned tables, the quarantine and the report; return the report."""
    ensure_utc(spark)
    at = ingested_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    annotated = cleaning.annotate_all(feeds, stored)
    writes = {CLEAN_NAMES[feed]: (lambda f=feed: store.replace(
        CLEAN_NAMES[f], cleaning.clean_table(annotated.tables[f], f, at))) for feed in FEED_COLUMNS}
    writes[QUARANTINE] = lambda: store.replace(QUARANTINE, cleaning.rejected_lines(annotated))
    writes[REPORT] = lambda: store.replace(REPORT, cleaning.cleaning_report(annotated))
    return run_concurrently(writes)[REPORT]


def silver(store: TableStore) -> dict[str, DataFrame]:
    return {feed: store.read(CLEAN_NAMES[feed]) for feed in FEED_COLUMNS}


def load_warehouse(spark: SparkSession, store: TableStore, loaded_at: _dt.datetime | None = None, reset: bool = False) -> DataFrame:
    """Build dimensions and facts from the cleaned tables and append unseen keys; ``reset`` replaces what is stored.

    The constraints are checked on the candidate tables first; any violation
    stops the load before anything is written.
    """
    ensure_utc(spark)
    at = loaded_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    built = Warehouse.build(silver(store), at)
    candidate = Warehouse(**run_concurrently({name: (lambda d=df: stored(d)) for name, df in built.tables().items()}))
    return write_warehouse(spark, candidate, store, reset)


def refuse_violations(checks: DataFrame) -> None:
    """Raises an error if any constraint check found offending rows."""
    bad = checks.where(F.col("violations") > 0).limit(20).collect()
    if bad:
        raise ConstraintViolation(f"warehouse constraints violated: {[r.asDict() for r in bad]}")


def _write_whole(store: TableStore, name: str, table: DataFrame) -> int:
    keys = {key: surrogate_key(column) for key, column in FACT_KEYS.get(name, {}).items()}
    return store.replace(name, table, PARTITIONING.get(name), keys).count()


def _add_checked(store: TableStore, name: str, table: DataFrame) -> int:
    """Add the unseen rows of a table whose constraints hold; return how many.

    Its keys are unique then, so a first load writes it as it is, without looking for repeated keys again.
    """
    if not store.exists(name):
        return _write_whole(store, name, table)
    return store.insert_ignore(name, table, [TABLE_KEYS[name]], PARTITIONING.get(name))


def load_table(candidate: Warehouse, name: str, store: TableStore) -> DataFrame:
    """Check and append one table of a stored warehouse alone; return it as stored.

    A date that is found among those of this table is found in the whole dimension too, so no other fact is read.
    """
    table = getattr(candidate, name)
    parts = {dim: getattr(candidate, dim) for fact, _, dim in FOREIGN_KEYS if fact == name and dim != "dim_date"}
    if name in FACTS:
        parts["dim_date"] = dates_of_facts({name: table})
    alone = Warehouse(**{f.name: parts.get(f.name) for f in fields(Warehouse)} | {name: table})
    refuse_violations(check_constraints(alone, name))
    _add_checked(store, name, table)
    index_loaded(store, {name: table})
    return store.read(name)


def write_warehouse(spark: SparkSession, candidate: Warehouse, store: TableStore, reset: bool = False) -> DataFrame:
    """Check the constraints of stored candidate tables, then append their unseen keys; ``reset`` replaces what is stored."""
    refuse_violations(check_constraints(candidate))

    def write(name: str) -> int:
        if reset:
            return _write_whole(store, name, getattr(candidate, name))
        return _add_checked(store, name, getattr(candidate, name))

    counts = run_concurrently({
        name: (lambda n=name: write(n))
        for name in DIMENSIONS + FACTS})
    if reset:
        reset_stream(store)
        reset_aggregates(store)
    else:
        index_loaded(store, candidate.tables())
    return _summary(spark, [(name, counts[name]) for name in DIMENSIONS + FACTS], "table_name", "rows_inserted")


def build_marts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Rebuild the seven marts from the stored warehouse, replace each, then run the gate."""
    wh = Warehouse.read(store)
    built = marts.build_all(wh)
    sizes = run_concurrently({name: (lambda n=name: store.replace(n, built[n]).count()) for name in built})
    stored = {name: store.read(name) for name in marts.MART_NAMES}
    store.replace(GATE, marts.quality_gate(stored))
    return _summary(spark, [(name, sizes[name]) for name in marts.MART_NAMES], "mart_name", "row_count")


def gate_passed(store: TableStore) -> bool:
    return store.read(GATE).where(F.col("status") == "fail").limit(1).count() == 0


def run_models(spark: SparkSession, store: TableStore, seed: int = 42) -> None:
    """Train and save the churn model, score every subscribed user, detect anomalies, forecast."""
    wh = Warehouse.read(store)
    watch = store.read("mart_watch_time")

    def churn_risk() -> None:
        features = store.replace("churn_features", churn.churn_features(wh, store.read("mart_engagement_daily")))
        split = store.replace("churn_split", churn.stratified_split(features, seed=seed))
        model = churn.train_churn_model(split.where(~F.col("is_test")))
        model.write().overwrite().save(store.path(MODEL_DIR))
        store.replace(CHURN_SCORES, churn.churn_scores(PipelineModel.load(store.path(MODEL_DIR)), features))

    run_concurrently({
        "churn": churn_risk,
        "engagement": lambda: store.replace(ANOMALY_TABLES["engagement_anomalies"],
                                            timeseries.engagement_anomalies(watch)),
        "ads": lambda: store.replace(ANOMALY_TABLES["ad_anomalies"],
                                     timeseries.ad_anomalies(store.read("mart_ad_performance"))),
        "surges": lambda: store.replace(ANOMALY_TABLES["content_surges"], timeseries.content_surges(wh.fact_view)),
        "forecast": lambda: store.replace(FORECAST, timeseries.watch_time_forecast(watch)),
    })


def rule_alerts(engagement: DataFrame, ads: DataFrame, retention_scores: DataFrame, surges: DataFrame,
                as_of: _dt.datetime) -> DataFrame:
    """The four alert rules in creation order, as one open alert table."""
    return alert_ops.build_alerts([
        alert_ops.engagement_alerts(engagement), alert_ops.ad_alerts(ads),
        alert_ops.churn_alerts(retention_scores), alert_ops.content_alerts(surges)], as_of)


def model_retention_scores(store: TableStore) -> DataFrame:
    scores = store.read(CHURN_SCORES)
    return scores.select("user_id", F.col("churn_probability").cast("double").alias("churn_probability"),
                         "risk_tier")


def stored_stand_in_scores(store: TableStore) -> DataFrame:
    """Digit-based stand-in scores of the stored churn population, for checkable alert runs."""
    return stand_in_retention_scores(store.read("churn_features"))


def stand_in_retention_scores(features: DataFrame) -> DataFrame:
    return features.select("user_id", digit_score("user_id").alias("churn_probability")).withColumn(
        "risk_tier", risk_tier("churn_probability"))


def alert_engine(spark: SparkSession, store: TableStore, as_of: _dt.datetime = AS_OF, mode: str = "full",
                 retention_scores: DataFrame | None = None) -> DataFrame:
    """Run the rules over the stored model outputs, merge into stored alerts and queue notifications."""
    scores = retention_scores if retention_scores is not None else model_retention_scores(store)
    new = rule_alerts(store.read(ANOMALY_TABLES["engagement_anomalies"]), store.read(ANOMALY_TABLES["ad_anomalies"]),
                      scores, store.read(ANOMALY_TABLES["content_surges"]), as_of)
    merged = alert_ops.merge_alerts(store.read(ALERTS), new, mode) if (mode == "refresh" and store.exists(ALERTS)) \
        else new
    current = store.replace(ALERTS, merged)
    store.replace(OUTBOX, alert_ops.notification_outbox(current))
    return current


def log_task(spark: SparkSession, store: TableStore, dag_id: str, task_id: str, run_id: str, status: str,
             message: str | None = None) -> None:
    """Append one task outcome to the run log."""
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("dag_id", T.StringType()),
                           T.StructField("task_id", T.StringType()), T.StructField("run_id", T.StringType()),
                           T.StructField("status", T.StringType()), T.StructField("message", T.StringType()),
                           T.StructField("logged_at", T.TimestampType())])
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    row = [(int(now.timestamp() * 1_000_000), dag_id, task_id, run_id, status, message, now)]
    spark.createDataFrame(row, schema).write.mode("append").parquet(store.path(RUN_LOG))


def stored_table_names() -> list[str]:
    cleaned = list(CLEAN_NAMES.values())
    return (cleaned + DIMENSIONS + FACTS + marts.MART_NAMES + [CHURN_SCORES]
            + list(ANOMALY_TABLES.values()) + [FORECAST, ALERTS])


def refresh_warehouse(spark: SparkSession, feeds: Feeds, store: TableStore, mode: str = "full",
                      as_of: _dt.datetime = AS_OF, dag_id: str = "daily_refresh",
                      retention_scores=None) -> DataFrame:
    """Clean, load, marts, gate, models and alerts; 'full' resets all stored tables.

    A 'full' run writes a new version of each table, and nothing of the old ones
    is read again; 'refresh' keeps stored tables, so a rerun
    on the same feeds inserts nothing and keeps acknowledgements.  Each task's
    outcome is appended to the run log; a failed gate stops models and alerts.
    """
    if mode not in ("full", "refresh"):
        raise ValueError(f"unknown mode {mode!r}")
    run_id = f"{mode}__{as_of.isoformat()}"

    def task(name, fn):
        start = time.perf_counter()
        try:
            out = fn()
        except Exception as exc:
            log_task(spark, store, dag_id, name, run_id, "failed", repr(exc))
            raise
        log_task(spark, store, dag_id, name, run_id, "success", f"ok in {time.perf_counter() - start:.1f} s")
        return out

    task("clean_feeds", lambda: bronze_to_silver(spark, feeds, store))
    task("load_warehouse", lambda: load_warehouse(spark, store, reset=mode == "full"))
    task("build_marts", lambda: build_marts(spark, store))
    if not gate_passed(store):
        log_task(spark, store, dag_id, "mart_quality_gate", run_id, "failed", "mart tests failed")
        raise GateFailure("mart tests failed; models and alerts not run")
    log_task(spark, store, dag_id, "mart_quality_gate", run_id, "success", "ok")
    task("run_models", lambda: run_models(spark, store))
    scores = retention_scores(store) if callable(retention_scores) else retention_scores
    task("alert_engine", lambda: alert_engine(spark, store, as_of, "refresh" if mode == "refresh" else "full",
                                              scores))
    sizes = run_concurrently({name: (lambda n=name: store.read(n).count()) for name in stored_table_names()})
    counts = [("alert_engine" if name == ALERTS else name, sizes[name]) for name in stored_table_names()]
    return _summary(spark, counts, "table_name", "row_count")
