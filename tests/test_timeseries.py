import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelmetrics.operators import timeseries


def _series(spark, values):
    start = dt.date(2026, 1, 1)
    rows = [(start + dt.timedelta(days=i), None if v is None else Decimal(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "full_date date, value decimal(20,2)")


def test_rolling_zscore_needs_seven_previous_values(spark):
    scored = timeseries.rolling_zscore(_series(spark, ["1", "2", "3", "4", "5", "6", "7", "20"]), [], "full_date",
                                       "value").orderBy("full_date").collect()
    assert all(r.z is None for r in scored[:7])
    assert round(scored[7].z, 4) == 7.4066 and scored[7]._prev_sum == Decimal("28.00")
    flat = timeseries.rolling_zscore(_series(spark, ["5"] * 7 + ["50"]), [], "full_date", "value").collect()
    gap = timeseries.rolling_zscore(_series(spark, ["1", None, "3", "4", "5", "6", "7", "20"]), [], "full_date",
                                    "value").collect()
    assert all(r.z is None for r in flat) and all(r.z is None for r in gap)


def test_engagement_anomalies_only_flag_drops(spark):
    up = _series(spark, ["1", "2", "3", "4", "5", "6", "7", "20"]).withColumnRenamed("value", "total_watch_seconds")
    assert timeseries.engagement_anomalies(up.withColumn("genre", F.lit("g"))).count() == 0
    down = _series(spark, ["20", "21", "22", "23", "24", "25", "26", "1"]).withColumnRenamed(
        "value", "total_watch_seconds")
    rows = timeseries.engagement_anomalies(down).collect()
    assert len(rows) == 1 and rows[0].severity == "critical" and rows[0].expected_value == Decimal("23.00")


def test_forecast_straight_line(spark):
    watch = _series(spark, ["10", "20", "30"]).withColumnRenamed("value", "total_watch_seconds")
    rows = timeseries.watch_time_forecast(watch).orderBy("forecast_date").collect()
    assert [round(r.predicted_watch_seconds, 6) for r in rows] == [40.0, 50.0, 60.0, 70.0, 80.0, 90.0, 100.0]
    assert all(abs(r.upper_bound - r.lower_bound) < 1e-6 for r in rows)
    assert str(rows[0].forecast_date) == "2026-01-04"


def test_backtest_equals_a_forecast_from_each_prefix(spark):
    import datetime as dt

    import numpy as np
    from reelmetrics.operators.timeseries import forecast_backtest
    days = [(0, 10.0), (1, 20.0), (2, 40.0), (5, 1_000_000.25), (6, 7.5), (11, 90.0)]
    start = dt.date(2026, 1, 1)
    mart = spark.createDataFrame([(start + dt.timedelta(d), v) for d, v in days], "full_date date, total_watch_seconds double")
    got = {((r.origin_date - start).days, (r.forecast_date - start).days): r for r in forecast_backtest(mart).collect()}
    expected = {(a, b) for a, _ in days for b, _ in days if 1 <= b - a <= 7}
    assert set(got) == expected
    for (origin, day), r in got.items():
        x, y = np.array([p for p in days if p[0] <= origin]).T
        slope, intercept = np.polyfit(x, y, 1) if len(x) > 1 else (0.0, y[0])
        spread = np.sqrt(np.mean((y - intercept - slope * x) ** 2))
        assert abs(r.predicted_watch_seconds - intercept - slope * day) < 1e-3
        assert abs(r.upper_bound - r.predicted_watch_seconds - spread) < 1e-3
        assert r.horizon_days == day - origin and abs(r.abs_error - abs(dict(days)[day] - r.predicted_watch_seconds)) < 1e-6
