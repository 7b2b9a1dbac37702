"""Mixing sources to target weights: how often each document is taken.

Every document of a source should be taken equally often on average, say 1.3 times. Each is taken once for the whole
part; the rest is a probability that pivotal rounding turns into one more copy or none. Two documents at a time
exchange probability, at random but without changing the words expected of the pair, until one of them is settled.
The other one carries on. Groups of documents do this at the same time; what each leaves over meets in the next level
of a reduction tree, so a source misses its target by less than its last document.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.llm.rows import broadcast_if_small
from reelmetrics.session import cut

FAN_IN = 64  # documents, or what groups of them left over, that one step of the tree rounds together


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size): ``share`` of all words, dealt by weight, capped at ``most`` sizes.

    Sources take the weights in turn, by name, null last. What a cap leaves over goes to the others by weight until none
    is above its cap; that is one level of words per weight, found by going through the sources from the lowest cap up.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = most * F.col("source_size")
    weighted = sizes.withColumn("weight", weight.cast("double")).withColumn("cap", cap.cast("double"))
    upward = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    onward = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    # The first source whose cap lies above the level reached there, and all after it, stay under their caps.
    levels = weighted.withColumn("level", F.when(F.col("cap") / F.col("weight") >= level, level))
    reached = F.first("level", ignorenulls=True).over(upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("reached", reached).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("reached"), F.col("cap"))).alias("target"))


_OPEN = "struct<order:bigint,id:{id},size:double,whole:bigint,open:double>"
_STATE = f"struct<item:{_OPEN},done:array<struct<id:{{id}},size:double,copies:bigint>>>"


def _draw(seed: int, *columns: Column | str) -> Column:
    """A number from 0 up to 1 that depends on the seed and the columns alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 53)) / F.lit(float(1 << 53))


def _settle(state: Column, item: Column, seed: int, kind: str) -> Column:
    """One exchange between the open document of ``state`` and ``item``; ``open`` counts words of probability."""
    held = state["item"]
    a, x, b, y = held["size"], held["open"], item["size"], item["open"]
    up, down = F.least(a - x, y), F.least(x, b - y)
    rises = F.coalesce(_draw(seed, held["order"], item["order"], x) < down / (up + down), F.lit(True))
    done = lambda one, extra: F.concat(state["done"], F.array(F.struct(one["id"].alias("id"), one["size"].alias("size"), (one["whole"] + extra).alias("copies"))))
    now = lambda one, words: F.struct(one["order"], one["id"], one["size"], one["whole"], words)
    after = lambda settled, extra, rest, words: F.struct(now(rest, words), done(settled, extra)).cast(_STATE.format(id=kind))
    return (F.when(rises & (a - x <= y), after(held, 1, item, y - (a - x)))
            .when(rises, after(item, 0, held, x + y))
            .when(x <= b - y, after(held, 0, item, y + x))
            .otherwise(after(item, 1, held, x - (b - y))))


def pivotal_copies(items: DataFrame, levels: int, seed: int) -> DataFrame:
    """Settles rows (source, order, id, size, whole, open) into (source, id, size, copies).

    ``copies`` is ``whole``, plus one with probability open / size. ``order`` decides who meets whom.
    """
    kind = items.schema["id"].dataType.simpleString()
    settled = []
    for level in reversed(range(levels)):
        met = F.sort_array(F.collect_list(F.struct("order", "id", "size", "whole", "open")))
        groups = items.groupBy("source", F.pmod("order", F.lit(FAN_IN**level)).alias("group")).agg(met.alias("items"))
        start = F.struct(F.element_at("items", 1), F.array()).cast(_STATE.format(id=kind))
        state = F.aggregate(F.slice("items", 2, F.size("items")), start, lambda s, i: _settle(s, i, seed, kind))
        rounded = cut(groups.select("source", state.alias("state")))
        settled.append(rounded.select("source", F.explode("state.done").alias("done")).select("source", "done.*"))
        items = rounded.select("source", "state.item.*")
    lucky = _draw(seed, "order") < F.col("open") / F.col("size")
    settled.append(items.select("source", "id", "size", (F.col("whole") + lucky.cast("long")).alias("copies")))
    return reduce(DataFrame.unionByName, settled)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: id, size, source, source_size, target, copies and taken (size times copies).

    A size counts the words between white space; null texts have none. Targets are described at ``source_targets``.
    No document is taken more than ``most`` times, rounded up. Documents without words get the whole part alone. Repeated
    rows and equal ids are documents of their own. The same rows give the same copies, in whatever order they are read.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = cut(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), size.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = cut(sources)
    targets = cut(source_targets(sources.drop("rows"), weights, share, most))
    levels = math.ceil(math.log(sources.agg(F.max("rows")).first()[0] or 1, FAN_IN))

    rates = targets.select(F.col("source").alias("of"), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    wanted = sized.join(broadcast_if_small(rates), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", F.xxhash64(F.lit(seed), "id").alias("order"), "id", F.col("size").cast("double").alias("size"),
        F.floor("rate").alias("whole"), (F.col("size") * (F.col("rate") - F.floor("rate"))).alias("open"))
    even = wanted.where("open <= 0").select("source", "id", "size", F.col("whole").alias("copies"))
    copies = even.unionByName(pivotal_copies(wanted.where("open > 0"), max(1, levels), seed))
    size = F.col("size").cast("long")
    return copies.join(broadcast_if_small(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_column), size.alias("size"), F.col("source").alias(source_column), "source_size", "target",
        "copies", (size * F.col("copies")).alias("taken"))
