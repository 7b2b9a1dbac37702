"""One entry point per query: ``fn(spark, feeds_dir) -> DataFrame``.

``feeds_dir`` is a folder holding the raw feeds (``<name>.parquet``), the event
messages, the run log and the acknowledgement requests.  Queries that only
read return a lazy plan.  Queries whose job writes tables (cleaning, loading,
marts, alerts, the stream) run that job against a fresh store folder under the
session's shared checkpoint folder and return the stored result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reelmetrics.operators import approx, churn, cleaning, funnels, marts, quality, reach, reports, sequences, sessions, timeseries
from reelmetrics.operators.attribution import ad_attribution as attribute_ads
from reelmetrics.operators.breaks import trend_breaks as find_breaks
from reelmetrics.operators.seasonal import seasonal_forecast as forecast_weekdays
from reelmetrics.operators.survival import subscriber_survival as survival_curves
from reelmetrics.operators.warehouse import DIMENSIONS, PUBLIC_COLUMNS, check_constraints
from reelmetrics.plans import jobs
from reelmetrics.plans.context import AS_OF, Pipeline
from reelmetrics.session import ensure_utc, shared_dir, stored
from reelmetrics.sources.feeds import Feeds, read_messages
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming import aggregates
from reelmetrics.streaming.decode import STREAM_DECODE_COLUMNS, decode_messages
from reelmetrics.streaming.loader import (AD_FACT_COLUMNS, STREAM_SOURCE, VIEW_FACT_COLUMNS, StreamLoader,
                                          exported_messages, replay_archive, run_stream, stream_metrics as outcome_metrics)
from reelmetrics.streaming.publisher import encode_events, publish

# What the alert rules, and the marts and scores behind them, read of the event facts.
ALERT_COLUMNS = {"fact_view": ["user_id", "content_id", "device_name", "date_key", "watch_seconds"],
                 "fact_ad": ["campaign_id", "date_key", "impression", "click"]}
# A second alert run, one day after the first, for merging.
SECOND_RUN_AT = _dt.datetime(2026, 4, 2, 0, 0, 0)
WAREHOUSE_COLUMNS = {
    "dim_date": ["date_key", "full_date", "year", "quarter", "month", "month_name", "day", "day_of_week",
                 "day_name", "is_weekend"],
}


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, shared_dir(spark, purpose))


def _written(spark: SparkSession, name: str, table: DataFrame) -> DataFrame:
    """Write a result as the table ``name`` of a fresh store; return it as stored."""
    return _store(spark, name).replace(name, table)


# -- cleaning -------------------------------------------------------------------

def bronze_to_silver(spark: SparkSession, feeds_dir: str) -> DataFrame:
    ensure_utc(spark)
    return jobs.bronze_to_silver(spark, Feeds.read(spark, feeds_dir), _store(spark, "bronze_to_silver"))


def _clean(feed: str):
    def query(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return _written(spark, jobs.CLEAN_NAMES[feed], Pipeline(spark, feeds_dir).clean[feed])
    query.__name__ = jobs.CLEAN_NAMES[feed]
    query.__doc__ = f"The cleaned rows of {feed}."
    return query


clean_users = _clean("users_raw")
clean_content = _clean("content_raw")
clean_views = _clean("views_raw")
clean_ads = _clean("ads_raw")
clean_subscriptions = _clean("subscriptions_raw")
clean_support = _clean("support_raw")


def cleaning_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return cleaning.cleaning_report(Pipeline(spark, feeds_dir).annotated)


def rejected_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "rejected_lines", cleaning.rejected_lines(Pipeline(spark, feeds_dir).annotated))


# -- warehouse ------------------------------------------------------------------

def load_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    ensure_utc(spark)
    store = _store(spark, "load_warehouse")
    jobs.bronze_to_silver(spark, Feeds.read(spark, feeds_dir), store)
    return jobs.load_warehouse(spark, store)


def _table(name: str):
    def query(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return jobs.load_table(Pipeline(spark, feeds_dir, materialize=True).warehouse, name, _store(spark, name)).select(*PUBLIC_COLUMNS[name])
    query.__name__ = name
    query.__doc__ = f"The {name} table as a load into an empty warehouse builds it."
    return query


dim_date = _table("dim_date")
dim_user = _table("dim_user")
dim_content = _table("dim_content")
dim_device = _table("dim_device")
dim_geography = _table("dim_geography")
dim_campaign = _table("dim_campaign")
fact_view = _table("fact_view")
fact_ad = _table("fact_ad")
fact_subscription = _table("fact_subscription")
fact_support = _table("fact_support")


def warehouse_constraints(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return check_constraints(Pipeline(spark, feeds_dir, materialize=True).warehouse)


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    ensure_utc(spark)
    return jobs.refresh_warehouse(spark, Feeds.read(spark, feeds_dir), _store(spark, "refresh_warehouse"), "full",
                                  AS_OF, retention_scores=jobs.stored_stand_in_scores)


# -- marts ------------------------------------------------------------------------

def _mart(name: str):
    def query(spark: SparkSession, feeds_dir: str) -> DataFrame:
        return _written(spark, name, Pipeline(spark, feeds_dir).mart(name))
    query.__name__ = name
    query.__doc__ = f"The {name} KPI mart."
    return query


mart_watch_time = _mart("mart_watch_time")
mart_completion_rate = _mart("mart_completion_rate")
mart_retention = _mart("mart_retention")
mart_subscriber_growth = _mart("mart_subscriber_growth")
mart_ad_performance = _mart("mart_ad_performance")
mart_content_performance = _mart("mart_content_performance")
mart_engagement_daily = _mart("mart_engagement_daily")


def rate_violations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir)
    return marts.rate_violations(p.mart("mart_completion_rate"), p.mart("mart_ad_performance"))


def mart_quality_gate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    built = Pipeline(spark, feeds_dir, materialize=True).marts
    store = _store(spark, "mart_quality_gate")
    return marts.quality_gate(jobs.run_concurrently({name: (lambda n=name: store.replace(n, built[n])) for name in built}))


def build_marts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    ensure_utc(spark)
    store = _store(spark, "build_marts")
    jobs.write_warehouse(spark, Pipeline(spark, feeds_dir, materialize=True).warehouse, store)
    return jobs.build_marts(spark, store)


def subscription_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of each subscription, from all lines of its feed."""
    p = Pipeline(spark, feeds_dir)
    return _written(spark, "subscription_history", sequences.subscription_history(p.feeds.subscriptions, p.clean["users_raw"]))


def up_next(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Titles to recommend to each viewer, by what others watched after the same title."""
    store = _store(spark, "up_next")
    views = store.replace("viewed", Pipeline(spark, feeds_dir).warehouse.fact_view.select(
        "user_id", "content_id", "event_timestamp", "event_id"))
    successors = store.replace("title_successors", sequences.title_successors(views))
    return store.replace("up_next", sequences.up_next(views, successors))


def viewing_sessions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return sessions.viewing_sessions(Pipeline(spark, feeds_dir).warehouse.fact_view)


def approx_daily_viewers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_daily_viewers(Pipeline(spark, feeds_dir).warehouse.fact_view)


def approx_title_reach(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_title_reach(Pipeline(spark, feeds_dir).warehouse.fact_view)


def approx_watch_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return approx.approx_watch_quantiles(Pipeline(spark, feeds_dir).warehouse.views_with_titles())


def ad_attribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = Pipeline(spark, feeds_dir).warehouse
    return attribute_ads(wh.fact_ad, wh.fact_view)


def audience_reach(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store a summary of viewers per date and genre, and answer all periods from it."""
    daily = _store(spark, "audience_reach").replace("daily_viewers", reach.daily_viewers(Pipeline(spark, feeds_dir).warehouse.views_with_titles()))
    return reach.audience_reach(daily)


def subscriber_survival(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = Pipeline(spark, feeds_dir).warehouse
    views = stored(wh.fact_view.select("user_id", "event_timestamp"))
    return survival_curves(wh.fact_subscription, views, wh.dim_user)


def viewing_funnels(spark: SparkSession, feeds_dir: str) -> DataFrame:
    views = Pipeline(spark, feeds_dir).warehouse.fact_view
    return funnels.viewing_funnels(stored(views.select("user_id", "content_id", "event_type", "event_timestamp", "event_id")))


def watched_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return funnels.watched_together(Pipeline(spark, feeds_dir).warehouse.fact_view)


# -- anomalies and forecast ------------------------------------------------------

def engagement_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "engagement_anomalies", Pipeline(spark, feeds_dir).engagement_anomalies)


def ad_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "ad_anomalies", Pipeline(spark, feeds_dir).ad_anomalies)


def content_surges(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "content_surges", Pipeline(spark, feeds_dir).content_surges)


def title_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return timeseries.title_trends(Pipeline(spark, feeds_dir).warehouse.fact_view)


def cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.cohort_retention(Pipeline(spark, feeds_dir).warehouse.fact_view)


def ad_frequency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.ad_frequency(Pipeline(spark, feeds_dir).warehouse.fact_ad)


def warehouse_views(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the warehouse and open it to SQL; one row for each view with its row count."""
    store = _store(spark, "warehouse_views")
    jobs.bronze_to_silver(spark, Feeds.read(spark, feeds_dir), store)
    jobs.load_warehouse(spark, store)
    names = store.register_views([*DIMENSIONS, "fact_view", "fact_ad", "fact_subscription"], "stg_")
    return spark.sql(" UNION ALL ".join(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM {name}" for name in names))


def watch_time_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "watch_time_forecast", Pipeline(spark, feeds_dir).forecast)


def seasonal_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _written(spark, "seasonal_forecast", forecast_weekdays(_mart_rows(spark, feeds_dir, "mart_watch_time")))


def trend_breaks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return find_breaks(stored(Pipeline(spark, feeds_dir).warehouse.fact_view.select("content_id", "event_timestamp")))


def _mart_rows(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """A mart that several steps read, stored once."""
    return stored(Pipeline(spark, feeds_dir).mart(name))


def forecast_backtest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How far the forecast made on each past day would have missed."""
    return timeseries.forecast_backtest(Pipeline(spark, feeds_dir).mart("mart_watch_time"))


# -- churn -----------------------------------------------------------------------

def _features(p: Pipeline) -> DataFrame:
    return p.shared("churn_features", lambda: churn.churn_features(p.warehouse, p.mart("mart_engagement_daily")))


def churn_features(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _features(Pipeline(spark, feeds_dir))


def churn_split(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return churn.stratified_split(_features(Pipeline(spark, feeds_dir))).select("user_id", "churn", "is_test")


def _stand_in(p: Pipeline) -> DataFrame:
    return churn.stand_in_scores(_features(p)).withColumnRenamed("churn_probability", "p")


def churn_threshold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return churn.best_f1_threshold(stored(_stand_in(Pipeline(spark, feeds_dir))))


def _threshold_value(scored: DataFrame) -> float:
    return float(churn.best_f1_threshold(scored).first()["threshold"])


def churn_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    scored = stored(_stand_in(Pipeline(spark, feeds_dir)))
    return churn.classification_metrics(scored, _threshold_value(scored))


def _trained(spark: SparkSession, feeds_dir: str, purpose: str):
    ensure_utc(spark)
    p = Pipeline(spark, feeds_dir)
    store = _store(spark, purpose)
    features = store.replace("churn_features", _features(p))
    split = store.replace("churn_split", churn.stratified_split(features))
    model = churn.train_churn_model(split.where(~F.col("is_test")))
    model.write().overwrite().save(store.path(jobs.MODEL_DIR))
    return store, features, split, PipelineModel.load(store.path(jobs.MODEL_DIR))


def churn_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _, split, model = _trained(spark, feeds_dir, "churn_model")
    test = churn.score(model, split.where(F.col("is_test"))).select(
        "user_id", "churn", F.round("p", 5).alias("p"))
    scored = store.replace("churn_test_scores", test)
    metrics = churn.classification_metrics(scored, _threshold_value(scored))
    stack = "stack(6, 'threshold', threshold, 'accuracy', accuracy, 'precision', precision, 'recall', recall, " \
            "'f1', f1, 'roc_auc', roc_auc) AS (metric, value)"
    return metrics.selectExpr(stack)


def churn_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, features, _, model = _trained(spark, feeds_dir, "churn_scores")
    return store.replace(jobs.CHURN_SCORES, churn.churn_scores(model, features))


# -- alerts ----------------------------------------------------------------------

def _retention_scores(p: Pipeline) -> DataFrame:
    return p.shared("retention_scores", lambda: jobs.stand_in_retention_scores(_features(p)))


def _alerts(p: Pipeline, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return p.shared(f"alerts_{as_of:%Y%m%d%H%M%S}", lambda: jobs.rule_alerts(
        p.engagement_anomalies, p.ad_anomalies, _retention_scores(p), p.content_surges, as_of))


# -- reports ---------------------------------------------------------------------

def audience_live(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir)
    return reports.audience_live(p.warehouse.fact_view, p.as_of)


def audience_by_device(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.audience_by_device(Pipeline(spark, feeds_dir).warehouse.fact_view)


def content_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True)
    return reports.content_scorecard(p.warehouse, p.mart("mart_content_performance"))


def content_daily_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.content_daily_trend(Pipeline(spark, feeds_dir).warehouse.fact_view)


def top_content(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_content(Pipeline(spark, feeds_dir).mart("mart_content_performance"))


def subscriber_360(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True)
    return reports.subscriber_360(p.warehouse, p.mart("mart_engagement_daily"), _retention_scores(p))


def subscriber_recent(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True)
    return reports.subscriber_recent(p.warehouse, p.mart("mart_engagement_daily"), _alerts(p))


def churn_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir)
    return reports.churn_ranking(_retention_scores(p), p.warehouse.dim_user, tier="high")


def campaign_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.campaign_summary(Pipeline(spark, feeds_dir).mart("mart_ad_performance"))


def dashboard_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True)
    return reports.dashboard_kpis(p.warehouse, p.mart("mart_completion_rate"), p.mart("mart_retention"),
                                  p.mart("mart_ad_performance"), _alerts(p))


def watch_time_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.watch_time_trend(Pipeline(spark, feeds_dir).mart("mart_watch_time"))


def subscriber_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.subscriber_trend(Pipeline(spark, feeds_dir).mart("mart_subscriber_growth"))


def top_genres(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return reports.top_genres(Pipeline(spark, feeds_dir).mart("mart_watch_time"))


def event_feed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    wh = Pipeline(spark, feeds_dir).warehouse
    return reports.event_feed(wh.fact_view, wh.fact_ad)


def forecast_with_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir)
    return reports.forecast_with_history(p.forecast, p.mart("mart_watch_time"))


def risk_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True, columns=ALERT_COLUMNS)
    return reports.risk_summary(_retention_scores(p), _alerts(p), p.engagement_anomalies, p.ad_anomalies,
                                p.content_surges)


# -- data quality ----------------------------------------------------------------

def _checks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, p = _streamed(spark, feeds_dir, "data_quality_checks")
    return quality.data_quality_checks(p.warehouse, p.run_log, store.read("dead_letters"), p.as_of)


def data_quality_checks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _checks(spark, feeds_dir)


def quality_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.quality_summary(_checks(spark, feeds_dir))


def table_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir, materialize=True)
    stored_tables = p.warehouse.tables()
    tables = {name: stored_tables[name] for name in
              ["dim_user", "dim_content", "dim_device", "dim_geography", "dim_campaign", "dim_date",
               "fact_view", "fact_ad", "fact_subscription", "fact_support"]}
    tables["alerts"] = _alerts(p)
    tables["churn_risk_scores"] = _features(p)
    return quality.table_row_counts(tables)


def recent_runs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.recent_runs(Pipeline(spark, feeds_dir).run_log)


# -- streaming -------------------------------------------------------------------

def _streamed(spark: SparkSession, feeds_dir: str, purpose: str, callbacks=(), before=None):
    """Batch-load the warehouse, then run the stream loader over the messages once."""
    p = Pipeline(spark, feeds_dir, materialize=True)
    store = _store(spark, purpose)
    jobs.write_warehouse(spark, p.warehouse, store)
    if before is not None:
        before(store)
    loader = StreamLoader(store, on_batch=list(callbacks))
    run_stream(spark, exported_messages(spark, feeds_dir), loader, store.path("_checkpoints/stream_loader"))
    return store, p


def stream_decode(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return decode_messages(Pipeline(spark, feeds_dir).messages).select(*STREAM_DECODE_COLUMNS)


def stream_view_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_view_facts")
    return store.read("fact_view").where(F.col("source_file") == STREAM_SOURCE).select(*VIEW_FACT_COLUMNS)


def stream_ad_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_ad_facts")
    return store.read("fact_ad").where(F.col("source_file") == STREAM_SOURCE).select(*AD_FACT_COLUMNS)


def stream_dead_letters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_dead_letters")
    return store.read("dead_letters").select("msg_offset", "topic", "payload", "error")


def stream_dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_dim_date")
    return store.read("dim_date").where(F.col("loaded_by") == "stream").select(*WAREHOUSE_COLUMNS["dim_date"])


def stream_metrics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_metrics")
    return outcome_metrics(store)


def stream_loader(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_loader")
    counts = [
        store.read("fact_view").where(F.col("source_file") == STREAM_SOURCE).select(F.lit("fact_view").alias("t")),
        store.read("fact_ad").where(F.col("source_file") == STREAM_SOURCE).select(F.lit("fact_ad").alias("t")),
        store.read("dim_date").where(F.col("loaded_by") == "stream").select(F.lit("dim_date").alias("t")),
        store.read("dead_letters").select(F.lit("dead_letters").alias("t")),
    ]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    found = rows.groupBy(F.col("t").alias("table_name")).agg(F.count(F.lit(1)).alias("rows_added"))
    names = spark.createDataFrame([("fact_view",), ("fact_ad",), ("dim_date",), ("dead_letters",)], "table_name string")
    return names.join(found, on="table_name", how="left").select(
        "table_name", F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"))


def replay_topics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the warehouse anew, then restore the streamed facts from the archived topics."""
    store = _store(spark, "replay_topics")
    jobs.write_warehouse(spark, Pipeline(spark, feeds_dir, materialize=True).warehouse, store)
    return replay_archive(store, read_messages(spark, feeds_dir, "topic_archive"))


def stream_watch_time_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_watch_time_daily", [aggregates.update_watch_daily])
    nothing = aggregates.watch_daily_rows(store.read("fact_view").limit(0), store.read("dim_content"))
    return store.read_or(aggregates.WATCH_DAILY, nothing).select(*nothing.columns)


def stream_live_audience(spark: SparkSession, feeds_dir: str) -> DataFrame:
    store, _ = _streamed(spark, feeds_dir, "stream_live_audience", [aggregates.update_live_audience])
    nothing = aggregates.live_audience_rows(store.read("fact_view").limit(0))
    return store.read_or(aggregates.LIVE_AUDIENCE, nothing).select(*nothing.columns)


def event_publisher(spark: SparkSession, feeds_dir: str) -> DataFrame:
    p = Pipeline(spark, feeds_dir)
    store = _store(spark, "event_publisher")
    publish(encode_events(p.clean["views_raw"], p.clean["ads_raw"]), store.path("topics"))
    return spark.read.parquet(store.path("topics"))
