"""Watch-time forecasts that know weekdays, by exponential smoothing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEK = 7
TESTED_WEEKS = 4
LEAST_FOR_TEST = 42
_LEVEL_RATES, _WEEKDAY_RATES = (a.ravel() for a in np.meshgrid([0.02, 0.05, 0.1, 0.2, 0.35, 0.5], [0.0, 0.05, 0.1, 0.2, 0.35]))
_COVERAGE = 0.8


def _smooth(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next week's forecast, and the forecasts' past errors for each of a week's days ahead.

    Level and weekday pattern follow each day by a share of its error. All pairs of shares run side by side; the one with the
    smallest errors one day ahead is kept. The first two weeks only set the start, so they aren't tested.
    """
    if len(y) < 2 * WEEK:
        return np.full(WEEK, y.mean()), np.abs(y - y.mean())[:, None]
    start = y[:2 * WEEK].reshape(2, WEEK)
    level = np.full(len(_LEVEL_RATES), start.mean())
    pattern = np.repeat((start.mean(axis=0) - start.mean())[:, None], len(level), axis=1)
    misses, ahead = np.zeros(len(level)), []
    for day in range(2 * WEEK, len(y) + 1):
        ahead.append(level + np.roll(pattern, -day, axis=0))
        if day == len(y):
            break
        error = y[day] - ahead[-1][0]
        misses += error ** 2
        level = level + _LEVEL_RATES * error
        pattern[day % WEEK] += _WEEKDAY_RATES * error
    forecasts = np.array(ahead)[:, :, misses.argmin()]
    errors = np.full((len(y) - 2 * WEEK, WEEK), np.nan)
    for step in range(WEEK):
        came = y[2 * WEEK + step:]
        errors[:len(came), step] = np.abs(came - forecasts[:len(came), step])
    return forecasts[-1], errors


def _line(y: np.ndarray) -> np.ndarray:
    slope, start = np.polyfit(np.arange(len(y)), y, 1)
    return start + slope * (len(y) + np.arange(WEEK))


def _band(errors: np.ndarray) -> float:
    known = errors[~np.isnan(errors)]
    return float(np.quantile(known, _COVERAGE)) if len(known) else 0.0


def forecast_series(y: np.ndarray) -> dict:
    """Forecast of the seven days after ``y`` with its band, and the mean errors of this method and of a line over the last four weeks."""
    predicted, errors = _smooth(y)
    tested = {"backtest_error": None, "line_error": None}
    if len(y) >= LEAST_FOR_TEST:
        cuts = [len(y) - WEEK * k for k in range(TESTED_WEEKS, 0, -1)]
        tested = {name: float(np.mean([np.abs(y[c:c + WEEK] - method(y[:c])) for c in cuts]))
                  for name, method in (("backtest_error", lambda past: _smooth(past)[0]), ("line_error", _line))}
    return {"predicted_watch_seconds": predicted, "lower_bound": predicted - _band(errors), "upper_bound": predicted + _band(errors), **tested}


def seasonal_forecast(mart_watch_time: DataFrame) -> DataFrame:
    """Forecasts of daily watch time for the week after the last date: overall, by genre and by device.

    A series has a value on every date from the first to the last of the whole mart. The band is the range that held four of
    five past forecasts. Each series is a group of its own, with a row per date.
    """
    dates = mart_watch_time.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last"))
    first, last = dates.select("first").scalar(), dates.select("last").scalar()
    sums = (mart_watch_time.select("full_date", "total_watch_seconds", F.expr("stack(3, 'all', 'all', 'genre', genre, 'device', device_name) AS (dimension, value)"))
            .groupBy("dimension", "value", "full_date").agg(F.sum("total_watch_seconds").cast("double").alias("seconds"))
            .withColumns({"place": F.datediff("full_date", first), "days": F.datediff(last, first) + 1, "last": last}))

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(series["days"].iloc[0])
        y[series["place"]] = series["seconds"]
        after = pd.date_range(pd.Timestamp(series["last"].iloc[0]) + pd.Timedelta(days=1), periods=WEEK).date
        return pd.DataFrame({"dimension": series["dimension"].iloc[0], "value": series["value"].iloc[0], "forecast_date": after, **forecast_series(y)})

    return sums.groupBy("dimension", "value").applyInPandas(
        forecast, "dimension string, value string, forecast_date date, predicted_watch_seconds double, lower_bound double, upper_bound double, "
                  "backtest_error double, line_error double")
