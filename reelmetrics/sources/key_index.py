"""Keys that a stored table holds, split by hash, so that a lookup reads only the parts where its keys could be.

The number of parts follows the number of keys when the index is built. A small batch so reads a few parts of bounded size,
however long the history is. Each key is kept with the load that brought it: a load that is repeated after a failure can
leave its own keys out of account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmetrics.sources.store import TableStore

ROWS_PER_PART = 1_000_000


class KeyIndex:
    def __init__(self, store: TableStore, name: str, keys: list[str], rows_per_part: int = ROWS_PER_PART):
        self.store, self.name, self.keys, self.rows_per_part = store, name, keys, rows_per_part

    def exists(self) -> bool:
        return self.store.exists(self.name)

    def _part(self, parts: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int").alias("part")

    def _parts(self) -> int:
        row = self.store.read(self.name).select("parts").first()
        return row["parts"] if row else 1

    def _rows(self, keys: DataFrame, parts: int) -> DataFrame:
        return keys.select(*self.keys, F.col("load").cast("string").alias("load"), F.lit(parts).alias("parts"), self._part(parts))

    def build(self, keys: DataFrame) -> None:
        """Replaces the index by ``keys``, which have a column ``load`` (null for those that were always there)."""
        parts = -(-keys.count() // self.rows_per_part) or 1
        self.store.replace(self.name, self._rows(keys, parts), ["part"])

    def near(self, keys: DataFrame, load: str | None = None) -> DataFrame:
        """Stored keys of all parts that could hold one of ``keys``, without those that only ``load`` brought."""
        parts = self._parts()
        touched = [r["part"] for r in keys.select(self._part(parts)).distinct().collect()]
        return self.store.read(self.name).where(F.col("part").isin(touched) & ~F.col("load").eqNullSafe(F.lit(load or ""))).select(*self.keys)

    def missing(self, keys: DataFrame, load: str | None = None) -> DataFrame:
        """Those of ``keys`` that aren't stored, each once."""
        return keys.select(*self.keys).distinct().join(self.near(keys, load), self.keys, "left_anti")

    def add(self, keys: DataFrame, load: str | None = None) -> None:
        """Adds keys as brought by ``load``. Adding them again for the same load does no harm."""
        new = keys.select(*self.keys).distinct().withColumn("load", F.lit(load))
        self.store.append(self.name, self._rows(new, self._parts()), ["part"])
