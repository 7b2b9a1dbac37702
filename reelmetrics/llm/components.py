"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import cut


def _hang_on_least(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Ties each node's neighbours to the least node among them and itself.

    With ``only_larger`` that is done to neighbours above the node; else ``edges`` lead downwards, and to all of them.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    tied = edges.join(least, "a")
    if only_larger:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the edges (a, b); a component is named for its least node.

    Alternates two steps that hang nodes on ever smaller neighbours until each hangs on its component's least one. Each
    turn is stored in the shared checkpoint folder; the driver sees only a count and a checksum.
    """
    down = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = cut(_hang_on_least(_hang_on_least(both, True), False))
        now = tuple(down.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if now == state:
            break
        state = now
    nodes = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
