"""How far viewers get with a title, and which titles share viewers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.session import stored

ENDS = ("complete", "skip")
INTERRUPTIONS = ("pause", "buffer")


def viewing_funnels(fact_view: DataFrame) -> DataFrame:
    """Attempts to watch each title, by how they ended and whether they were interrupted.

    A viewer's events of a title fall into stretches, each up to and with a 'complete' or 'skip'. A stretch with a 'play'
    is one attempt: it begins with the first one, and is interrupted by a 'pause' or 'buffer' after that. Stretches are
    numbered within days, which a small table of daily counts then puts in sequence, so long histories are never ordered whole.
    """
    key = ["user_id", "content_id"]
    rows = fact_view.select(*key, "event_type", F.struct("event_timestamp", "event_id").alias("at"), F.to_date("event_timestamp").alias("day"),
                            F.col("event_type").isin(*ENDS).cast("long").alias("ends"))
    before = lambda w: F.coalesce(F.sum("ends").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = rows.withColumn("stretch", before(Window.partitionBy(*key, "day").orderBy("at")))
    days = rows.groupBy(*key, "day").agg(F.sum("ends").alias("ends"))
    offsets = days.select(*key, "day", before(Window.partitionBy(*key).orderBy("day")).alias("earlier"))
    numbered = within.join(offsets, [*key, "day"]).withColumn("stretch", F.col("stretch") + F.col("earlier"))
    attempts = numbered.groupBy(*key, "stretch").agg(
        F.min(F.when(F.col("event_type") == "play", F.col("at"))).alias("begun"),
        F.max(F.when(F.col("event_type").isin(*INTERRUPTIONS), F.col("at"))).alias("broken"),
        F.max(F.when(F.col("ends") > 0, F.col("event_type"))).alias("end")).where("begun is not null")
    interrupted = F.coalesce(F.col("broken") > F.col("begun"), F.lit(False))
    number = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    per_viewer = attempts.groupBy(*key, "end", interrupted.alias("interrupted")).agg(F.count(F.lit(1)).alias("n"))
    end = F.coalesce("end", F.lit(""))
    viewers = per_viewer.groupBy(*key).agg(
        F.sum("n").alias("attempts"), number(end == "complete").alias("completed"), number((end == "complete") & ~F.col("interrupted")).alias("completed_straight"),
        number(end == "skip").alias("skipped"), number(end == "").alias("open"), number(F.col("interrupted")).alias("interrupted"))
    sums = ["attempts", "completed", "completed_straight", "skipped", "open", "interrupted"]
    return viewers.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers"), *(F.sum(c).alias(c) for c in sums))


def watched_together(fact_view: DataFrame, least_viewers: int = 20, least_share: float = 0.02) -> DataFrame:
    """All sets of titles that at least ``least_viewers`` viewers and ``least_share`` of them have watched completely.

    Titles that are too rare alone are left out first; frequent-pattern trees over the others then find every set.
    """
    pairs = stored(fact_view.select("user_id", "content_id").distinct())
    viewers = pairs.select("user_id").distinct().count()
    # The least whole number of viewers; half a viewer less keeps rounding from moving it.
    needed = max(least_viewers, -(-viewers * round(least_share * 1_000_000) // 1_000_000))
    alone = stored(pairs.groupBy("content_id").agg(F.count(F.lit(1)).alias("viewers")).where(F.col("viewers") >= needed))
    baskets = stored(pairs.join(alone, "content_id", "left_semi").groupBy("user_id").agg(F.collect_list("content_id").alias("items")))
    model = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(1, baskets.count())), minConfidence=1.0)
    sets = model.fit(baskets).freqItemsets.where(F.size("items") > 1).select(F.sort_array("items").alias("titles"), F.col("freq").alias("viewers"))
    # Titles whose share is known may be many, so each set's shares are joined, not looked up.
    shares = sets.select("titles", F.explode("titles").alias("content_id")).join(alone.select("content_id", (F.col("viewers") / viewers).alias("share")), "content_id")
    chance = shares.groupBy("titles").agg(F.product("share").alias("chance"))
    support = F.col("viewers") / F.lit(float(max(1, viewers)))
    return sets.join(chance, "titles").select("titles", "viewers", support.alias("support"), (support / F.col("chance")).alias("lift"))
