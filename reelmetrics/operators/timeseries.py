"""Anomaly detection on daily series and the straight-line watch-time forecast.

A series is a DataFrame of ``(keys..., date, value)``, one row per observed
date; missing days are simply absent.  Windows are partitioned by the series
keys, and every series holds one row per day, so no window ever sees fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import mean_half_up

LOOKBACK = 7
WARN_Z = 2.0
CRITICAL_Z = 3.0
FORECAST_MODEL_VERSION = "watch_time_linreg_v1"


def rolling_zscore(series: DataFrame, keys: list[str], order: str, value: str,
                   window: int = LOOKBACK) -> DataFrame:
    """Add ``_prev_sum``, ``expected``, ``z`` against the previous ``window`` rows of each series.

    ``z`` is null unless all previous values exist and are not all equal, and
    when the current value is null; ``expected`` is the exact previous mean.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order).rowsBetween(-window, -1)
    v = F.col(value)
    prev_n = F.count(v).over(w)
    prev_rows = F.count(F.lit(1)).over(w)
    spread = F.max(v).over(w) != F.min(v).over(w)
    sd = F.stddev_samp(v.cast("double")).over(w)
    mean = F.avg(v.cast("double")).over(w)
    ok = (prev_n == window) & (prev_rows == window) & spread & v.isNotNull()
    return (series
            .withColumn("_prev_sum", F.sum(v).over(w))
            .withColumn("_prev_ok", ok)
            .withColumn("z", F.when(F.col("_prev_ok"), (v.cast("double") - mean) / sd))
            .withColumn("_mean_d", mean))


def severity(z: Column | str, warn: float = WARN_Z, critical: float = CRITICAL_Z) -> Column:
    """'critical' when |z| > critical, 'warning' when |z| > warn, else null."""
    z = F.col(z) if isinstance(z, str) else z
    return F.when(F.abs(z) > critical, "critical").when(F.abs(z) > warn, "warning")


def daily_watch_totals(mart_watch_time: DataFrame) -> DataFrame:
    """One value per date: the sum of the watch-time mart's totals."""
    return (mart_watch_time.groupBy("full_date")
            .agg(F.sum("total_watch_seconds").cast("decimal(20,2)").alias("value")))


def engagement_anomalies(mart_watch_time: DataFrame) -> DataFrame:
    """Days whose total watch time falls far below the mean of the previous seven days."""
    scored = rolling_zscore(daily_watch_totals(mart_watch_time), [], "full_date", "value")
    flagged = scored.withColumn("severity", severity("z")).where(F.col("severity").isNotNull() & (F.col("z") < 0))
    return flagged.select(
        F.col("full_date").alias("detected_date"), F.lit("total_watch_seconds").alias("metric"),
        F.col("value").alias("actual_value"),
        mean_half_up("_prev_sum", F.lit(LOOKBACK), 2, 2, 20).alias("expected_value"),
        F.round(F.col("z"), 4).cast("decimal(38,4)").alias("z_score"), "severity")


AD_METRICS = ["ctr", "ad_fill_rate"]


def ad_anomalies(mart_ad_performance: DataFrame) -> DataFrame:
    """Campaign-days whose CTR or fill rate departs far from the previous seven, either way."""
    stack = ", ".join(f"'{m}', `{m}`" for m in AD_METRICS)
    long = mart_ad_performance.selectExpr(
        "full_date", "campaign_id", f"stack({len(AD_METRICS)}, {stack}) AS (metric, value)")
    scored = rolling_zscore(long, ["campaign_id", "metric"], "full_date", "value")
    flagged = scored.withColumn("severity", severity("z")).where(F.col("severity").isNotNull())
    return flagged.select(
        F.col("full_date").alias("detected_date"), "campaign_id", "metric",
        F.col("value").cast("decimal(8,4)").alias("actual_value"),
        mean_half_up("_prev_sum", F.lit(LOOKBACK), 4, 4, 8).alias("expected_value"),
        F.round(F.col("z"), 4).cast("decimal(38,4)").alias("z_score"), "severity")


def content_surges(fact_view: DataFrame) -> DataFrame:
    """Title-days whose view count surges far above the title's previous seven active days."""
    daily = (fact_view.groupBy("content_id", "date_key").agg(F.count(F.lit(1)).alias("view_count"))
             .withColumn("full_date", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")))
    scored = rolling_zscore(daily, ["content_id"], "full_date", "view_count")
    flagged = scored.withColumn("severity", severity("z")).where(F.col("severity").isNotNull() & (F.col("z") > 0))
    return flagged.select(
        F.col("full_date").alias("detected_date"), "content_id", "view_count",
        mean_half_up("_prev_sum", F.lit(LOOKBACK), 0, 2, 10).alias("expected_views"),
        F.round(F.col("z"), 4).cast("decimal(38,4)").alias("z_score"), F.lit("surge").alias("trend_type"))


def linear_trend(series: DataFrame, date: str = "full_date", value: str = "value") -> DataFrame:
    """One row: first and last date, OLS intercept and slope on days since the first date,
    and the population deviation of the residuals."""
    first = series.agg(F.min(date)).scalar()
    xy = series.select(F.datediff(F.col(date), first).cast("double").alias("x"),
                       F.col(value).cast("double").alias("y"), F.col(date).alias("_d"))
    fit = xy.agg(F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
                 F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                 F.covar_pop("x", "y").alias("cxy"), F.var_pop("x").alias("vx"))
    fit = fit.select("first_date", "last_date", "n",
                     F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0)).alias("slope"),
                     "mx", "my")
    fit = fit.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    resid_sd = xy.agg(F.sqrt(F.avg(F.pow(F.col("y") - intercept - slope * F.col("x"), 2)))).scalar()
    return fit.select("first_date", "last_date", "n", "intercept", "slope", resid_sd.alias("resid_sd"))


def linear_trends(series: DataFrame, keys: list[str], date: str = "full_date", value: str = "value") -> DataFrame:
    """For each key a straight line through its values by days since its own first date.

    Columns: keys, first_date, last_date, active_days, intercept, slope_per_day and residual_sd (population deviation).
    """
    first = series.groupBy(*keys).agg(F.min(date).alias("first_date"))
    xy = series.join(first, keys).select(*keys, "first_date", F.col(date).alias("_d"), F.col(value).cast("double").alias("y"),
                                         F.datediff(F.col(date), F.col("first_date")).cast("double").alias("x"))
    flat = (F.min("y") == F.max("y")) | (F.count("x") < 2)
    slope = F.when(flat, F.lit(0.0)).otherwise(F.covar_pop("x", "y") / F.nullif(F.var_pop("x"), F.lit(0.0)))
    fit = (xy.groupBy(*keys).agg(F.max("_d").alias("last_date"), F.count("x").alias("active_days"), slope.alias("slope_per_day"),
                                 F.avg("x").alias("_mx"), F.avg("y").alias("_my"))
           .withColumn("intercept", F.col("_my") - F.col("slope_per_day") * F.col("_mx")))
    miss = F.col("y") - F.col("intercept") - F.col("slope_per_day") * F.col("x")
    spread = xy.join(fit, keys).groupBy(*keys).agg(F.sqrt(F.avg(miss * miss)).alias("_sd"))
    return fit.join(first, keys).join(spread, keys).select(
        *keys, "first_date", "last_date", "active_days", "intercept", "slope_per_day",
        F.when(F.col("active_days") <= 2, F.lit(0.0)).otherwise(F.col("_sd")).alias("residual_sd"))


def title_trends(fact_view: DataFrame) -> DataFrame:
    """The trend of each title's daily watch time, over the dates on which it was watched."""
    known = fact_view.where(F.col("watch_seconds").isNotNull())
    daily = known.groupBy("content_id", F.to_date("event_timestamp").alias("full_date")).agg(F.sum("watch_seconds").alias("value"))
    return linear_trends(daily, ["content_id"])


def forecast_backtest(mart_watch_time: DataFrame, horizon: int = 7) -> DataFrame:
    """The forecast remade from each past day, beside what came: one row per day of origin and later observed day.

    Running moments over the days give each origin its own line, from the days up to it alone.
    """
    totals = daily_watch_totals(mart_watch_time)
    past = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = F.datediff(F.col("full_date"), F.min("full_date").over(past)).cast("double")
    days = totals.select("full_date", x.alias("x"), F.col("value").cast("double").alias("y"))
    slope = F.when(F.var_pop("x").over(past) > 0, F.covar_pop("x", "y").over(past) / F.var_pop("x").over(past)).otherwise(0.0)
    lines = days.withColumn("slope", slope).select(
        F.col("full_date").alias("origin_date"), "x", "slope",
        (F.avg("y").over(past) - F.col("slope") * F.avg("x").over(past)).alias("intercept"),
        F.collect_list(F.struct("x", "y")).over(past).alias("points"))
    # Each day's distance from the line itself: the difference of two large variances would lose the digits of a small one.
    missed = F.aggregate("points", F.lit(0.0), lambda sum_, p: sum_ + F.pow(p["y"] - F.col("intercept") - F.col("slope") * p["x"], 2))
    fits = lines.withColumn("spread", F.when(F.size("points") > 2, F.sqrt(missed / F.size("points"))).otherwise(0.0)).drop("points")
    ahead = fits.withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).select(
        "origin_date", F.date_add("origin_date", F.col("horizon_days")).alias("forecast_date"), "horizon_days", "spread",
        (F.col("intercept") + F.col("slope") * (F.col("x") + F.col("horizon_days"))).alias("predicted_watch_seconds"))
    came = totals.select(F.col("full_date").alias("forecast_date"), F.col("value").alias("actual_watch_seconds"))
    predicted = F.col("predicted_watch_seconds")
    return ahead.join(came, "forecast_date").select(
        "origin_date", "forecast_date", "horizon_days", "predicted_watch_seconds",
        (predicted - F.col("spread")).alias("lower_bound"), (predicted + F.col("spread")).alias("upper_bound"),
        "actual_watch_seconds", F.abs(F.col("actual_watch_seconds").cast("double") - predicted).alias("abs_error"))


def watch_time_forecast(mart_watch_time: DataFrame, horizon: int = 7) -> DataFrame:
    """Daily watch time for the ``horizon`` days after the last date, with a one-deviation band."""
    fit = linear_trend(daily_watch_totals(mart_watch_time)).where(F.col("n") > 0)
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    x = F.datediff("last_date", "first_date").cast("double") + F.col("h")
    pred = F.col("intercept") + F.col("slope") * x
    return steps.select(
        F.date_add("last_date", F.col("h")).alias("forecast_date"),
        pred.alias("predicted_watch_seconds"),
        (pred - F.col("resid_sd")).alias("lower_bound"),
        (pred + F.col("resid_sd")).alias("upper_bound"),
        F.lit(FORECAST_MODEL_VERSION).alias("model_version"))
