"""How long subscribers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOST = ("cancelled", "expired")


def subscriber_survival(fact_subscription: DataFrame, fact_view: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Share of subscribers still there after so many days: overall, by plan and by region (Kaplan-Meier).

    The feeds hold no end dates. A subscriber whose latest subscription is cancelled or expired was lost on the date of
    their last view; all others were still there on the last date of all views. Who subscribed before the first date of all
    views is only observed, and counted, from then on. Subscribers are counted by start and end before any ordering, so a
    curve is a running sum over its days.
    """
    day = F.to_date("event_timestamp")
    first, last = fact_view.agg(F.min(day)).scalar(), fact_view.agg(F.max(day)).scalar()
    latest = (fact_subscription.where("start_date is not null").groupBy("user_id")
              .agg(F.max(F.struct("start_date", "subscription_id", "plan", "status")).alias("s")).select("user_id", "s.*"))
    seen = fact_view.groupBy("user_id").agg(F.max(day).alias("last_view"))
    people = latest.join(seen, "user_id", "left").join(dim_user.select("user_id", "region"), "user_id", "left")
    lost = F.coalesce(F.col("status").isin(*LOST), F.lit(False))
    spans = people.select("plan", "region", lost.alias("lost"), "start_date", F.when(lost, F.col("last_view")).otherwise(last).alias("end_date"),
                          F.greatest("start_date", first).alias("seen_from")).where("end_date >= seen_from")
    counts = spans.groupBy("plan", "region", "lost", F.datediff("seen_from", "start_date").alias("enter"), F.datediff("end_date", "start_date").alias("leave")).agg(
        F.count(F.lit(1)).alias("n"))
    curves = counts.select("*", F.expr("stack(3, 'all', 'all', 'plan', plan, 'region', region) AS (dimension, value)"))
    step = lambda day, change, gone: F.struct(day.alias("tenure_days"), change.alias("change"), gone.alias("lost"))
    none, n = F.lit(0).cast("long"), F.col("n")
    steps = curves.select("dimension", "value", F.explode(F.array(
        step(F.col("enter"), n, none), step(F.col("leave"), none, F.when(F.col("lost"), n).otherwise(none)),
        step(F.col("leave") + 1, -n, none))).alias("step")).select("dimension", "value", "step.*")
    days = steps.groupBy("dimension", "value", "tenure_days").agg(F.sum("change").alias("change"), F.sum("lost").alias("lost"))
    so_far = Window.partitionBy("dimension", "value").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum("change").over(so_far)).where("lost > 0")
    return at_risk.select("dimension", "value", "tenure_days", "at_risk", "lost", F.product(1 - F.col("lost") / F.col("at_risk")).over(so_far).alias("survival"))
