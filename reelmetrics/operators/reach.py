"""Audience reach of any period, from a stored summary of viewers per date and genre.

A summary is a theta sketch: it is exact for up to 2^14 viewers and within about 1 % beyond, and sketches can be united and
intersected. So a period needs its days' summaries, never the events again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import key_to_date
from reelmetrics.operators.approx import SKETCH_LG_K


def daily_viewers(views_with_titles: DataFrame) -> DataFrame:
    """The viewers of each date and genre as a sketch."""
    return views_with_titles.groupBy(key_to_date("date_key").alias("full_date"), "genre").agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("viewers"))


def viewers_between(daily: DataFrame, first: str, last: str) -> int:
    """Distinct viewers of all genres from ``first`` to ``last``."""
    period = daily.where(F.col("full_date").between(first, last))
    return period.agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("viewers", SKETCH_LG_K)), F.lit(0))).first()[0]


def audience_reach(daily: DataFrame) -> DataFrame:
    """For each date, distinct viewers of the 1, 7 and 28 days up to it, per genre and overall (genre null).

    ``returning_7d`` counts those of the last 7 days who also watched in the 7 days before.
    """
    totals = daily.groupBy("full_date").agg(F.theta_union_agg("viewers", SKETCH_LG_K).alias("viewers"))
    each = daily.withColumn("overall", F.lit(False)).unionByName(totals.select("full_date", F.lit(None).cast("string").alias("genre"), "viewers", F.lit(True).alias("overall")))
    last = daily.agg(F.max("full_date")).scalar()
    # A genre also has a row on dates without a view of it, for 27 days after its latest one.
    dates = F.sequence("full_date", F.least(F.date_add("full_date", 27), last))
    grid = each.select("overall", "genre", F.explode(dates).alias("full_date")).distinct()
    held = grid.join(each.withColumnRenamed("genre", "g"), (F.col("g").eqNullSafe(F.col("genre"))) & (grid.overall == each.overall)
                     & (grid.full_date == each.full_date), "left").select(grid.overall, "genre", grid.full_date, "viewers")
    by_day = Window.partitionBy("overall", "genre").orderBy(F.unix_date("full_date"))

    def united(first: int, until: int) -> Column:
        return F.theta_union_agg("viewers", SKETCH_LG_K).over(by_day.rangeBetween(first, until))

    periods = held.select("full_date", "genre", united(0, 0).alias("d1"), united(-6, 0).alias("d7"), united(-27, 0).alias("d28"), united(-13, -7).alias("before"))
    count = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return periods.select("full_date", "genre", count("d1").alias("viewers_1d"), count("d7").alias("viewers_7d"), count("d28").alias("viewers_28d"),
                          count(F.theta_intersection("d7", "before")).alias("returning_7d"))
