"""Lasting changes in the level of a title's audience."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_DAYS = 7
_TIE = 1e-9  # costs closer than this share of the whole are equal


def best_breaks(series: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """First positions of the later stretches of the cheapest cut of ``series``.

    Dynamic programming over where the last stretch begins. A beginning is dropped for good once starting anew at a later
    place is cheaper, however the series goes on, so long series take little more than linear time.
    """
    n = len(series)
    steps = np.diff(series)
    penalty = 3 * math.log(n) * float(steps @ steps) / len(steps) / 2 if n > 1 else 0.0
    total, squares = np.concatenate([[0.0], series.cumsum()]), np.concatenate([[0.0], (series ** 2).cumsum()])
    tie = _TIE * max(1.0, squares[-1])
    cost, count, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_, dropped_at = np.array([0]), {}
    for end in range(least, n + 1):
        if end - least >= least:
            open_ = np.append(open_, end - least)
        open_ = np.array([s for s in open_ if dropped_at.get(s, n + 1) > end])
        stretch = squares[end] - squares[open_] - (total[end] - total[open_]) ** 2 / (end - open_)
        before = np.where(open_ > 0, cost[open_] + penalty, 0.0)
        whole = before + stretch
        breaks = np.where(open_ > 0, count[open_] + 1, 0)
        equal = np.flatnonzero(whole <= whole.min() + tie)
        chosen = equal[np.lexsort((open_[equal], breaks[equal]))[0]]
        cost[end], count[end], start[end] = whole[chosen], breaks[chosen], open_[chosen]
        for s in open_[whole > cost[end] + penalty + tie]:  # a stretch from here on is allowed once it is long enough
            dropped_at.setdefault(int(s), end + least)
    found, end = [], n
    while n >= least and start[end] > 0:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def trend_breaks(fact_view: DataFrame) -> DataFrame:
    """When each title's daily views moved to another lasting level, with the mean of the days before and after."""
    day = F.to_date("event_timestamp")
    last = fact_view.agg(F.max(day)).scalar()
    daily = fact_view.groupBy("content_id", day.alias("day")).agg(F.count(F.lit(1)).alias("views")).withColumn("last", last)

    def cut(title: pd.DataFrame) -> pd.DataFrame:
        first = pd.Timestamp(title["day"].min())
        place = (pd.to_datetime(title["day"]) - first).dt.days
        series = np.zeros((pd.Timestamp(title["last"].iloc[0]) - first).days + 1)
        series[place] = title["views"]
        at = best_breaks(series)
        edges = [0, *at, len(series)]
        means = [series[a:b].mean() for a, b in zip(edges, edges[1:], strict=False)]
        dates = pd.Series([(first + pd.Timedelta(days=k)).date() for k in at], dtype=object)
        return pd.DataFrame({"content_id": title["content_id"].iloc[0], "break_date": dates,
                             "views_before": means[:-1], "views_after": means[1:]})

    return daily.groupBy("content_id").applyInPandas(cut, "content_id string, break_date date, views_before double, views_after double")
