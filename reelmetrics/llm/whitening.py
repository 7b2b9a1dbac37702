"""Whitening of embeddings: uncorrelated components of equal variance, from the leading eigenvectors of the covariance.

Vectors are arrays of whole numbers (scale and round embeddings first), so that sums don't depend on the order of rows.
Rows whose array is null, holds nulls or isn't as long as most arrays take no part. Repeated rows each count. Components
with no variance are left out; without any variance, or without rows, the result is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.llm.eigen import leading_eigenpairs

_LONG = 2 ** 63


@dataclass
class Whitening:
    rows: int
    centre: np.ndarray  # of each dimension, the whole number nearest to its mean
    rest: np.ndarray  # sum of each dimension, counted from the centre
    covariance: np.ndarray
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors, one a column

    @property
    def explained(self) -> np.ndarray:
        """Share of the whole variance that lies along each component."""
        return self.values / np.trace(self.covariance)

    @property
    def identity_error(self) -> float:
        """Largest entry by which the covariance of the whitened vectors differs from the identity."""
        scaled = self.vectors / np.sqrt(self.values)
        return float(np.abs(scaled.T @ self.covariance @ scaled - np.eye(len(self.values))).max(initial=0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    whole = vectors.where(F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()) & (F.size(column) > 0))
    length = F.size(column).alias("length")
    common = whole.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(column) == (common["length"] if common else 0))


def _sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of vectors, and the sum of each dimension."""
    def partial(batches):
        n, total = 0, 0
        for batch in batches:
            if batch.num_rows:
                n, total = n + batch.num_rows, total + _matrix(batch.column(0)).sum(axis=0)
        if n:
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64()), "sums": pa.array([total], pa.list_(pa.int64()))})

    parts = vectors.select(column).mapInArrow(partial, "n long, sums array<long>")
    found = parts.select("n", F.posexplode("sums")).groupBy("pos").agg(F.sum("n").alias("n"), F.sum("col").alias("s")).orderBy("pos").collect()
    return (found[0]["n"] if found else 0), [r["s"] for r in found]


def _products(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the product of each two dimensions, counted from ``centre``."""
    size = len(centre)

    def partial(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = (_matrix(batch.column(0)) - centre).astype(float)
                total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "products": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.select(column).mapInArrow(partial, "i int, products array<double>")
    cells = parts.select("i", F.posexplode("products").alias("j", "p")).where("j <= i").groupBy("i", "j").agg(F.sum("p").alias("p"))
    out = np.zeros((size, size))
    for i, j, p in cells.toLocalIterator():
        out[i, j] = out[j, i] = p
    return out


def fit_whitening(vectors: DataFrame, column: str, most_components: int = 32) -> Whitening:
    """Learns the whitening from all vectors.

    Only sums come to the driver, as many as the square of the vectors' length.
    """
    usable = _usable(vectors, column)
    n, sums = _sums(usable, column)
    # Counted from the whole number nearest to the mean, products stay small and their sums exact.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = np.array([s - n * c for s, c in zip(sums, centre, strict=True)], np.int64)
    centre, offset = np.array(centre, np.int64), rest / max(1, n)
    covariance = _products(usable, column, centre) / n - np.outer(offset, offset) if n else np.zeros((0, 0))
    values, directions = leading_eigenpairs(covariance, most_components)
    return Whitening(n, centre, rest, covariance, values, directions)


def whiten(vectors: DataFrame, column: str, whitening: Whitening) -> DataFrame:
    """Rows of ``vectors`` with ``whitened`` (one number for each component) and ``deviation`` in place of ``column``.

    ``deviation`` is the squared distance from the mean times the square of the number of fitted rows: a whole number, or
    null if it doesn't fit into a long. Earlier columns of these names are replaced.
    """
    n, length, centre, rest = whitening.rows, len(whitening.centre), whitening.centre, whitening.rest
    projection = whitening.vectors / np.sqrt(whitening.values)
    kept = [c for c in vectors.columns if c not in (column, "whitened", "deviation")]

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _matrix(batch.column(batch.num_columns - 1)) - centre
            scaled = n * near - rest
            fits = (scaled.astype(float) ** 2).sum(axis=1) < _LONG * (1 - 1e-9)
            deviation = pa.array((scaled ** 2).sum(axis=1), pa.int64(), mask=~fits)
            whitened = (near - rest / n) @ projection
            offsets = np.arange(len(near) + 1, dtype=np.int32) * projection.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], deviation, lists], names=[*kept, "deviation", "whitened"])

    schema = vectors.select(*kept).schema.add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    usable = vectors.where((F.size(column) == length) & ~F.exists(column, lambda x: x.isNull())) if length else vectors.limit(0)
    return usable.select(*kept, column).mapInArrow(run, schema)


def whitened_components(vectors: DataFrame, column: str, most_components: int = 32) -> DataFrame:
    """One row for each vector and component: the whitened value, and how good the component is."""
    fit = fit_whitening(vectors, column, most_components)
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    rows = whiten(vectors, column, fit).withColumn("n", F.lit(fit.rows).cast("long"))
    kept = [c for c in rows.columns if c not in ("whitened", "component", "explained", "identity_error")]
    return (rows.select(*kept, F.posexplode("whitened").alias("component", "whitened"))
            .withColumn("component", F.col("component") + 1)
            .withColumn("explained", F.get(explained, F.col("component") - 1))
            .withColumn("identity_error", F.lit(fit.identity_error)))
