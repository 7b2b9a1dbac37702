"""What came before: versions of each subscription, and the titles that viewers go on to.

One key may own a large share of all rows, so no window spans a key's whole history. Rows are cut into chunks that
follow their order; a small table with one row per key and chunk links each chunk to those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.functions.parse import parse_date
from reelmetrics.functions.text import is_blank, mapped
from reelmetrics.operators.cleaning import PLAN_ALIASES, STATUSES

# Feed lines in one chunk.
CHUNK_LINES = 100_000


def with_previous(rows: DataFrame, key: str, chunk: Column, order: list[str], values: list[str]) -> DataFrame:
    """Adds ``previous``: the ``values`` of the row before in the same ``key``, null for the first; ``chunk`` rises with ``order``."""
    value = F.struct(*values)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order)
    rows = rows.withColumn("_chunk", chunk).withColumn("_in_chunk", F.lag(value).over(in_chunk))
    lasts = rows.groupBy(key, "_chunk").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    links = lasts.select(key, "_chunk", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")).alias("_before"))
    return (rows.join(links, [key, "_chunk"]).withColumn("previous", F.coalesce("_in_chunk", "_before"))
            .drop("_chunk", "_in_chunk", "_before"))


def subscription_history(raw: DataFrame, users: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Each change of a subscription's owner, plan, status or start date as a version of its own.

    ``raw`` holds all lines of the feed, ``users`` the known users. Values are compared after cleaning.
    """
    lines = raw.where(~is_blank("subscription_id")).join(users.select("user_id"), "user_id", "left_semi").select(
        "subscription_id", "user_id", mapped("plan", PLAN_ALIASES, "Unknown", keep_unmapped=True).alias("plan"),
        mapped("status", STATUSES, "unknown", keep_unmapped=False).alias("status"),
        parse_date("start_date").alias("start_date"), F.col("line_no").alias("from_line"))
    state = ["user_id", "plan", "status", "start_date"]
    chunk = F.floor(F.col("from_line") / chunk_lines)
    compared = with_previous(lines, "subscription_id", chunk, ["from_line"], state)
    same = F.lit(True)
    for name in state:
        same = same & F.col(name).eqNullSafe(F.col(f"previous.{name}"))
    starts = compared.where(F.col("previous").isNull() | ~same).withColumn("_chunk", chunk)

    chunks = Window.partitionBy("subscription_id").orderBy("_chunk")
    links = (starts.groupBy("subscription_id", "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.min("from_line").alias("_first"))
             .select("subscription_id", "_chunk", F.lead("_first").over(chunks).alias("_next"),
                     F.coalesce(F.sum("_n").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier")))
    in_chunk = Window.partitionBy("subscription_id", "_chunk").orderBy("from_line")
    return starts.join(links, ["subscription_id", "_chunk"]).select(
        "subscription_id", (F.col("_earlier") + F.row_number().over(in_chunk)).cast("int").alias("version"), *state, "from_line",
        F.coalesce(F.lead("from_line").over(in_chunk), "_next").alias("to_line")).withColumn("is_current", F.col("to_line").isNull())


def title_successors(fact_view: DataFrame, most: int = 10) -> DataFrame:
    """The titles to which most users went on from each title: at most ``most`` each, ties by id."""
    views = fact_view.select("user_id", "content_id", "event_timestamp", "event_id")
    moves = (with_previous(views, "user_id", F.date_trunc("hour", "event_timestamp"), ["event_timestamp", "event_id"], ["content_id"])
             .where(F.col("previous.content_id") != F.col("content_id"))
             .select("user_id", F.col("previous.content_id").alias("after_content_id"), "content_id").distinct())
    movers = moves.groupBy("after_content_id", "content_id").agg(F.count(F.lit(1)).alias("movers"))
    best = Window.partitionBy("after_content_id").orderBy(F.desc("movers"), "content_id")
    return movers.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= most).drop("_place")


def up_next(fact_view: DataFrame, successors: DataFrame) -> DataFrame:
    """For each user the successors of the latest title, without titles that the user has viewed."""
    latest = fact_view.groupBy("user_id").agg(
        F.max_by("content_id", F.struct("event_timestamp", "event_id")).alias("after_content_id"))
    viewed = fact_view.select("user_id", "content_id").distinct()
    unseen = latest.join(successors, "after_content_id").join(viewed, ["user_id", "content_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc("movers"), "content_id")
    return unseen.select("user_id", F.row_number().over(best).alias("position"), "content_id", "after_content_id", "movers")
