"""Shared plumbing: running a Python function over columns in Arrow batches, bounded samples, word hashes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

WORD = re.compile(r"\w+")
_SLICE = 256  # rows held as Python objects at a time
_KEPT_HASHES = 500_000


def map_columns(df: DataFrame, columns: list[str], schema: T.StructType,
                function: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Rows that ``function`` makes from an iterator over the values of ``columns``.

    Only the named columns leave the JVM, and a task holds a few hundred rows at a time.
    """
    arrow = to_arrow_schema(schema)

    def run(batches):
        def values():
            for batch in batches:
                for start in range(0, batch.num_rows, _SLICE):
                    yield from zip(*(c.to_pylist() for c in batch.slice(start, _SLICE).columns), strict=True)

        def packed(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

        pending = []
        for row in function(values()):
            pending.append(row)
            if len(pending) == _SLICE:
                yield packed(pending)
                pending = []
        if pending:
            yield packed(pending)

    return df.select(*columns).mapInArrow(run, schema)


def bounded_sample(df: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows of ``df`` at the most, chosen by a hash of ``key``, the same ones in each run."""
    share = most / max(1, df.count())
    return df if share >= 1 else df.where(F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) < int(share * 1_000_000))


def broadcast_if_small(stored: DataFrame, most: int = 10_000) -> DataFrame:
    """Marks a stored table for broadcasting if it has at most ``most`` rows; a larger one is joined by shuffling."""
    return F.broadcast(stored) if stored.limit(most + 1).count() <= most else stored


class WordHashes(dict):
    """64-bit hashes of words that all processes agree on; remembers a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _KEPT_HASHES:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that each bit of the result depends on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the lower-cased words."""
    words = WORD.findall((text or "").lower())
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def shingles(text: str | None, hashes: WordHashes, size: int = 5) -> np.ndarray:
    """Hashes of all runs of ``size`` lower-cased words in their order; a shorter text is one run, no words are none."""
    return runs(word_codes(text, hashes), size)


def runs(codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given by their hashes."""
    if not len(codes):
        return codes
    n = max(1, len(codes) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(min(size, len(codes))):
        out = mix(out * np.uint64(0x100000001B3) + codes[k:k + n])
    return out


def as_signed(x: np.ndarray) -> list[int]:
    return x.view(np.int64).tolist()
