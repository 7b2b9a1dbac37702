"""Hard negatives for contrastive training: rows of another label that come close to an anchor, but not too close.

Anchors are compared with all rows in blocks, by a threshold join over an inverted index. The index leaves out the leading
dimensions of a row that are too short to lift any product over the threshold. Partial products over the indexed dimensions
drop all pairs that the lengths of the left-out dimensions can't bring up to it; only the others are multiplied out. High
thresholds come first, and are lowered for the anchors whose lists they don't fill. So every list is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmetrics.session import shared_dir, stored

ANCHORS_AT_ONCE = 8192
_CELLS = 2_000_000  # products of anchors and rows held at a time
_STRIPE = 8  # dimensions that share a posting list
_ANY = 2 ** 62
_FIRST_THRESHOLDS = (0.8, 0.4, 0.2)  # of the anchor's product with itself


def _lengths(x: np.ndarray) -> np.ndarray:
    """Length of each row's first 0, 1, 2, ... stripes of dimensions."""
    squares = np.add.reduceat(x.astype(float) ** 2, np.arange(0, x.shape[1], _STRIPE), axis=1)
    return np.sqrt(np.hstack([np.zeros((len(x), 1)), squares.cumsum(axis=1)]))


def _reaching(queries: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and products of all pairs of a query and a row whose product is at least the query's threshold."""
    lengths, row_lengths = _lengths(queries), _lengths(rows)
    whole = lengths[:, -1]
    needed = np.divide(thresholds, whole, out=np.where(thresholds > 0, np.inf, -np.inf), where=whole > 0).min()
    skipped = (row_lengths[:, 1:] < needed * (1 - 1e-9)).sum(axis=1)  # leading stripes that aren't indexed
    order = np.argsort(skipped, kind="stable")
    skipped, rows, row_lengths = skipped[order], rows[order], row_lengths[order]
    # Whole numbers below 2^24 are exact in single precision.
    kind = np.float32 if whole.max() * row_lengths[:, -1].max() < 2 ** 24 else np.float64
    queries, rows = queries.astype(kind), rows.astype(kind)
    stripes = [slice(k, k + _STRIPE) for k in range(0, rows.shape[1], _STRIPE)]
    products = np.zeros((len(queries), len(rows)), kind)
    for k, stripe in enumerate(stripes):
        posted = np.searchsorted(skipped, k, "right")
        if posted:
            products[:, :posted] += queries[:, stripe] @ rows[:posted, stripe].T
    most = products
    if skipped[-1]:
        most = products + lengths.astype(kind)[:, skipped] * row_lengths[np.arange(len(rows)), skipped].astype(kind) * kind(1 + 1e-5) + kind(1e-3)
    q, r = np.nonzero(most >= thresholds.astype(kind)[:, None])
    found = products[q, r].astype(np.int64)
    for k, stripe in enumerate(stripes):
        left = np.flatnonzero(skipped[r] > k)
        found[left] += np.einsum("ij,ij->i", queries[q[left], stripe], rows[r[left], stripe]).astype(np.int64)
    reached = found >= thresholds[q]
    return q[reached], order[r[reached]], found[reached]


def _best(lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, want: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``want`` entries of each list, by falling score, then id."""
    order = np.lexsort((ids, -scores, lists))
    ordered = lists[order]
    place = np.arange(len(order)) - np.searchsorted(ordered, ordered, "left")
    order = order[place < want]
    return lists[order], scores[order], ids[order]


def _fill(batches: Iterator[pa.RecordBatch], anchors: dict, lists: dict, want: int, same_label: bool) -> tuple:
    """The best partners among the rows of one task, for lists of partners with scores from ``low`` to ``high``."""
    low = lists["low"].copy()
    used, first, per_anchor = np.unique(lists["anchor"], return_index=True, return_counts=True)
    vectors, labels, ids = (anchors[k][used] for k in ("x", "label", "id"))
    best = (np.empty(0, np.int64),) * 3
    step = max(1, _CELLS // len(used))
    for batch in batches:
        row_ids, row_labels = (batch.column(k).to_numpy() for k in (0, 1))
        rows = batch.column(2).flatten().to_numpy().reshape(batch.num_rows, -1)
        for start in range(0, batch.num_rows, step):
            part = slice(start, start + step)
            a, r, score = _reaching(vectors, np.minimum.reduceat(low, first), rows[part])
            fits = ((labels[a] == row_labels[part][r]) == same_label) & (ids[a] != row_ids[part][r])
            a, score, partner = a[fits], score[fits], row_ids[part][r[fits]]
            found = [best]
            for k in range(per_anchor.max()):
                has = per_anchor[a] > k
                entry = first[a[has]] + k
                inside = (score[has] >= low[entry]) & (score[has] <= lists["high"][entry])
                found.append((entry[inside], score[has][inside], partner[has][inside]))
            best = _best(*(np.concatenate(c) for c in zip(*found, strict=True)), want)
            full, last = np.unique(best[0][::-1], return_index=True)
            complete = np.bincount(best[0], minlength=len(low))[full] == want
            low[full[complete]] = best[1][::-1][last[complete]]  # what can't enter a full list needn't be found
    return best


def _join(rows: DataFrame, anchors: dict, lists: dict, thresholds: list[np.ndarray], want: int, same_label: bool, folder: str) -> DataFrame:
    """Writes the partners of each list, with its ``keys``, in steps of falling thresholds; the last one admits all that belong there."""
    schema = ", ".join(f"{k} long" for k in ("list", *lists["keys"], "partner", "score"))
    pending = np.arange(len(lists["anchor"]))
    by_list = Window.partitionBy("list")
    for step, threshold in enumerate(thresholds):
        last = step == len(thresholds) - 1
        now = {"anchor": lists["anchor"][pending], "low": threshold[pending], "high": lists["high"][pending]}
        keys = {k: v[pending] for k, v in lists["keys"].items()}

        def run(batches, now=now, keys=keys, numbers=pending):
            entry, score, partner = _fill(batches, anchors, now, want, same_label)
            columns = {"list": numbers[entry], **{k: v[entry] for k, v in keys.items()}, "partner": partner, "score": score}
            yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in columns.items()})

        ranked = rows.mapInArrow(run, schema).withColumn("rank", F.row_number().over(by_list.orderBy(F.desc("score"), "partner"))).where(F.col("rank") <= want)
        full = ranked.withColumn("n", F.count(F.lit(1)).over(by_list)).where((F.col("n") == want) | F.lit(last)).drop("n")
        full.write.parquet(f"{folder}/step={step}")
        if last:
            break
        filled = rows.sparkSession.read.parquet(f"{folder}/step={step}").where("rank = 1").select("list").toPandas()["list"]
        pending = np.setdiff1d(pending, filled)
        if not len(pending):
            break
    return rows.sparkSession.read.parquet(folder)


def _blocks(anchors: DataFrame) -> Iterator[dict]:
    """Bounded blocks of anchors as arrays."""
    held = []
    for row in anchors.toLocalIterator(prefetchPartitions=False):
        held.append(row)
        if len(held) == ANCHORS_AT_ONCE:
            yield _arrays(held)
            held = []
    if held:
        yield _arrays(held)


def _arrays(rows: list) -> dict:
    ids, labels, vectors = zip(*rows, strict=True)
    return {"id": np.array(ids, np.int64), "label": np.array(labels, np.int64), "x": np.array(vectors, np.int64)}


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, key: str = "vec_id", vector: str = "x", label: str = "label",
                        positives: int = 5, negatives: int = 3, nearest: int = 95, farthest: int = 50) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of other labels within a window.

    A negative's score (its product with the anchor) lies between ``farthest`` and ``nearest`` percent of the positive's.
    Equal scores are ordered by key. ``is_anchor`` is an SQL condition; ``vector`` holds whole numbers. Rows with a null key,
    label, vector or entry, or whose vector isn't as long as most, take no part. Rows that share a key are rows of their own,
    but never each other's partners. The driver holds a bounded block of anchors at a time.
    """
    spark = vectors.sparkSession
    whole = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~F.exists(vector, lambda x: x.isNull()) & (F.size(vector) > 0))
    rows = stored(whole.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<long>").alias("x"),
                               F.expr(is_anchor).alias("is_anchor")))
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("x") == (length["length"] if length else 0))
    columns = rows.select("key", "label", "x")
    folder = shared_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for number, anchors in enumerate(_blocks(rows.where("is_anchor").select("key", "label", "x"))):
        every = np.arange(len(anchors["id"]))
        itself = (anchors["x"] ** 2).sum(axis=1)
        lists = {"anchor": every, "high": np.full(len(every), _ANY), "keys": {}}
        steps = [*((share * itself).astype(np.int64) for share in _FIRST_THRESHOLDS), np.full(len(every), -_ANY)]
        close = _join(columns, anchors, lists, steps, positives, True, f"{folder}/positives-{number}").orderBy("list", "rank").toPandas()
        if close.empty:
            continue
        anchor, score = close["list"].to_numpy(), close["score"].to_numpy()
        high, low = nearest * score // 100, -(-farthest * score // 100)
        keys = {"anchor_id": anchors["id"][anchor], "positive_id": close["partner"].to_numpy(), "positive_score": score}
        lists = {"anchor": anchor, "high": high, "keys": keys}
        found = _join(columns, anchors, lists, [high - (high - low) // 4, low], negatives, False, f"{folder}/negatives-{number}")
        found.select("anchor_id", "positive_id", "rank", F.col("partner").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.mode("append").parquet(f"{folder}/found")
    return spark.read.schema(schema).parquet(f"{folder}/found")
