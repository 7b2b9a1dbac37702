"""Approximate distinct counts and quantiles that stay cheap at any scale.

Distinct viewers use theta sketches: mergeable partial aggregates of at most
2^lg_k hashes per group, exact while a group has fewer distinct values than
that and otherwise within about 1/sqrt(2^lg_k) relative error.  Quantiles use
KLL sketches, which merge map-side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import key_to_date

SKETCH_LG_K = 14
KLL_K = 400


def approx_daily_viewers(fact_view: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per date: exact views and estimated distinct viewers."""
    return (fact_view.groupBy("date_key")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).alias("approx_viewers"))
            .select(key_to_date("date_key").alias("full_date"), "views",
                    F.col("approx_viewers").cast("long").alias("approx_viewers")))


def approx_title_reach(fact_view: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per title: exact views and estimated distinct viewers; a hot title is one small sketch."""
    return (fact_view.groupBy("content_id")
            .agg(F.count(F.lit(1)).alias("total_views"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("user_id", lg_k)).cast("long")
                 .alias("approx_unique_viewers")))


def approx_watch_quantiles(views_with_titles: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per genre: row count and approximate 50th, 90th and 99th percentiles of watch seconds."""
    known = views_with_titles.where(F.col("watch_seconds").isNotNull())
    sketches = known.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_double(F.col("watch_seconds").cast("double"), k).alias("_s"))
    return sketches.select(
        "genre", "n",
        *[F.kll_sketch_get_quantile_double("_s", F.lit(q)).alias(name)
          for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])
