"""Positions and ranks without a single-task window over the whole input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_with_position(df: DataFrame, order: list[Column], limit: int, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` in ``order`` with their 1-based ``position``.

    The limit is applied first (a per-partition top-k merged once), so the
    numbering window only ever sees ``offset + limit`` rows.
    """
    page = df.orderBy(*order).limit(offset + limit)
    ranked = page.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.where(F.col("position") > offset)


def rank_desc(df: DataFrame, value: str, out: str, partitions: int = 64) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``value`` is strictly greater (SQL ``rank`` descending).

    Distinct values are counted first, range-partitioned by value, numbered
    within their partition, and shifted by the sizes of earlier partitions
    (one small row per partition), so no task holds more than one range.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(partitions, F.desc(value)).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_above_local", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    sizes = local.groupBy("_pid").agg(F.sum("_c").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))).select("_pid", "_offset")
    ranks = (local.join(F.broadcast(offsets), on="_pid", how="inner")
             .select(value, (F.col("_offset") + F.col("_above_local") + 1).cast("long").alias(out)))
    return df.join(ranks, on=value, how="inner")
