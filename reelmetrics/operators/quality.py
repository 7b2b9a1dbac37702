"""Runtime data-quality checks over the warehouse, the run log and the stream.

A check is a row ``(check, category, value, threshold, status)``.  Checks on one
table share one aggregate scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.ranking import top_with_position
from reelmetrics.operators.warehouse import Warehouse

MIN_VIEW_ROWS = 1000
MAX_NULL_PCT = 10
FRESH_HOURS = 24
FAILURE_HOURS = 24
MAX_WATCH_SECONDS = 21600


def _check(name: str, category: str, value: Column, threshold: str, status: Column) -> list[Column]:
    return [F.lit(name).alias("check"), F.lit(category).alias("category"), value.cast("double").alias("value"),
            F.lit(threshold).alias("threshold"), status.alias("status")]


def _zero_fails(v: Column) -> Column:
    return F.when(v == 0, "pass").otherwise("fail")


def data_quality_checks(wh: Warehouse, run_log: DataFrame | None, dead_letters: DataFrame | None,
                        as_of: _dt.datetime) -> DataFrame:
    """The eleven runtime checks; a missing run log or dead-letter table warns."""
    spark = wh.fact_view.sparkSession
    at = F.lit(as_of).cast("timestamp")
    ws = F.col("watch_seconds")
    v = wh.fact_view.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(ws.isNull()).alias("nulls"),
        F.count_distinct("event_id").alias("ids"),
        F.count_if((ws < 0) | (ws > MAX_WATCH_SECONDS)).alias("out_of_range"),
        F.max("event_timestamp").alias("newest"))
    users = wh.dim_user.agg((F.count(F.lit(1)) - F.count_distinct("user_id")).alias("dupes")).scalar()
    orphan_views = wh.fact_view.join(wh.dim_user.select("user_id"), on="user_id", how="left_anti") \
        .agg(F.count(F.lit(1))).scalar()
    orphan_ads = wh.fact_ad.join(wh.dim_campaign.select("campaign_id"), on="campaign_id", how="left_anti") \
        .agg(F.count(F.lit(1))).scalar()
    rule = wh.fact_ad.agg(F.count_if((F.col("click") == 1) & ~F.coalesce(F.col("impression") == 1, F.lit(False)))
                          ).scalar()
    null_pct = F.when(F.col("rows") > 0, F.round(F.lit(100.0) * F.col("nulls") / F.col("rows"), 2)).otherwise(0.0)
    hours = F.round((F.unix_micros(at) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0), 1)
    if run_log is not None:
        failures = run_log.agg(F.count_if((F.col("status") == "failed")
                                          & (F.col("logged_at") > at - F.expr(f"INTERVAL {FAILURE_HOURS} HOURS")))
                               ).scalar()
        failure_status = _zero_fails(failures)
    else:
        failures, failure_status = F.lit(None), F.lit("warn")
    if dead_letters is not None:
        dead = dead_letters.agg(F.count(F.lit(1))).scalar()
        dead_status = F.when(dead == 0, "pass").otherwise("warn")
    else:
        dead, dead_status = F.lit(None), F.lit("warn")
    rows = [
        _check("fact_view volume", "volume", F.col("rows"), f">= {MIN_VIEW_ROWS}",
               F.when(F.col("rows") >= MIN_VIEW_ROWS, "pass").otherwise("fail")),
        _check("watch_seconds null %", "null", null_pct, f"< {MAX_NULL_PCT}",
               F.when(null_pct < MAX_NULL_PCT, "pass").otherwise("warn")),
        _check("duplicate event_id in fact_view", "duplicate", F.col("rows") - F.col("ids"), "0",
               _zero_fails(F.col("rows") - F.col("ids"))),
        _check("uniqueness dim_user.user_id", "uniqueness", users, "0", _zero_fails(users)),
        _check("orphan fact_view -> dim_user", "referential", orphan_views, "0", _zero_fails(orphan_views)),
        _check("orphan fact_ad -> dim_campaign", "referential", orphan_ads, "0", _zero_fails(orphan_ads)),
        _check("watch_seconds in [0, 21600]", "range", F.col("out_of_range"), "0",
               _zero_fails(F.col("out_of_range"))),
        _check("business rule: click implies impression", "business_rule", rule, "0", _zero_fails(rule)),
        _check("freshness (hours since newest view)", "freshness", hours, f"<= {FRESH_HOURS}",
               F.when(hours <= FRESH_HOURS, "pass").otherwise("warn")),
        _check("pipeline failures (24h)", "pipeline", failures, "0", failure_status),
        _check("stream dead-letter events", "streaming", dead, "0", dead_status),
    ]
    # One row of measures makes all checks, so each table is read once.
    return v.select(F.inline(F.array(*(F.struct(*r) for r in rows))))


def quality_summary(checks: DataFrame) -> DataFrame:
    """Counts per status and the overall verdict: fail, else warn, else pass."""
    return checks.agg(F.count_if(F.col("status") == "pass").cast("long").alias("pass_count"),
                      F.count_if(F.col("status") == "warn").cast("long").alias("warn_count"),
                      F.count_if(F.col("status") == "fail").cast("long").alias("fail_count")) \
        .withColumn("overall_status", F.when(F.col("fail_count") > 0, "fail")
                    .when(F.col("warn_count") > 0, "warn").otherwise("pass"))


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest task outcomes by id."""
    return top_with_position(run_log, [F.desc("id")], n).select(
        "position", "id", "dag_id", "task_id", "status", "message", "logged_at").orderBy("position")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the served tables, one row each."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
