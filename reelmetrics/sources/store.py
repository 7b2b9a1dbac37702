"""A folder of Parquet tables: the warehouse, marts, model outputs and alerts.

Two write disciplines:

* ``insert_ignore`` appends only rows whose business key is not stored yet
  (first write wins, a replayed load adds nothing);
* ``replace`` writes a complete new version beside the old one and makes it
  current, so a table can be rebuilt from a plan that still reads it.  Versions
  that the same store object has written and replaced go after ``keep_replaced_s`` seconds.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION_PREFIX = "_v"


def _gathered(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of one partition value come together, so each value gets few files; large ones are still split."""
    return df.hint("rebalance", *columns).sortWithinPartitions(*columns)


class TableStore:
    def __init__(self, spark: SparkSession, root: str, keep_replaced_s: float = 24 * 3600):
        self.spark = spark
        self.keep_replaced_s = keep_replaced_s
        self._written: dict[str, list[str]] = {}  # own versions of each table, oldest first
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)

    # -- paths -------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path_cls(path)))

    def _versions(self, name: str) -> list[str]:
        base = self._path_cls(self.path(name))
        if not self._fs.exists(base):
            return []
        found = []
        for status in self._fs.listStatus(base):
            child = status.getPath().getName()
            if child.startswith(_VERSION_PREFIX) and self._fs.exists(
                    self._path_cls(f"{self.path(name)}/{child}/_SUCCESS")):
                found.append(child)
        return sorted(found)

    def _appended(self, name: str) -> bool:
        return self._exists(f"{self.path(name)}/_SUCCESS")

    def exists(self, name: str) -> bool:
        return bool(self._versions(name)) or self._appended(name)

    # -- reads -------------------------------------------------------------
    def _current(self, name: str) -> str:
        """The folder that holds the table: its newest version, if it was ever replaced."""
        versions = self._versions(name)
        return f"{self.path(name)}/{versions[-1]}" if versions else self.path(name)

    def _columns_of(self, folder: str) -> str:
        """Where the columns of a partitioned table are kept: without rows it has no files that would tell them."""
        return f"{self.root}/_columns/{folder[len(self.root) + 1:]}"

    def _keep_columns(self, df: DataFrame, folder: str) -> None:
        if not self._exists(f"{self._columns_of(folder)}/_SUCCESS"):
            self.spark.createDataFrame([], df.schema).write.mode("append").parquet(self._columns_of(folder))

    def read(self, name: str) -> DataFrame:
        folder = self._current(name)
        if self._exists(f"{self._columns_of(folder)}/_SUCCESS"):
            return self.spark.read.schema(self.spark.read.parquet(self._columns_of(folder)).schema).parquet(folder)
        return self.spark.read.parquet(folder)

    def read_or(self, name: str, empty: DataFrame) -> DataFrame:
        return self.read(name) if self.exists(name) else empty

    def register_views(self, names: list[str], prefix: str) -> list[str]:
        """Make stored tables readable in SQL under their names with ``prefix``; earlier views of these names are replaced."""
        for name in names:
            self.read(name).createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in names]

    # -- writes ------------------------------------------------------------
    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                derived: dict[str, Column] | None = None) -> DataFrame:
        """Write ``df`` whole as the new current version of ``name``.

        ``derived`` tells how columns follow from others: they are made again after the rows are gathered, not moved with them.
        """
        version = f"{_VERSION_PREFIX}{time.time_ns():020d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            self._keep_columns(df, f"{self.path(name)}/{version}")
            rows = _gathered(df.drop(*(derived or {})), partition_by).withColumns(derived or {}).select(*df.columns)
            writer = rows.write.mode("errorifexists").partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/{version}")
        self._remove_replaced(name, version)
        return self.read(name)

    def _remove_replaced(self, name: str, version: str) -> None:
        """Remove own versions that were replaced long enough ago; ``version`` is complete and now the current one."""
        written = self._written.setdefault(name, [])
        written.append(version)
        # A version was replaced when the next one was made.
        while len(written) > 1 and time.time_ns() - int(written[1][len(_VERSION_PREFIX):]) >= self.keep_replaced_s * 1e9:
            folder = f"{self.path(name)}/{written.pop(0)}"
            for old in (folder, self._columns_of(folder)):
                self._fs.delete(self._path_cls(old), True)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Add all rows of ``df`` to the current version of ``name``."""
        writer = df.write.mode("append")
        if partition_by:
            self._keep_columns(df, self._current(name))
            writer = _gathered(df, partition_by).write.mode("append").partitionBy(*partition_by)
        writer.parquet(self._current(name))

    def _unseen(self, name: str, df: DataFrame, keys: list[str], partition: str | None = None) -> DataFrame:
        """The rows of ``df`` whose ``keys`` are not stored, one row for each key; a ``partition`` column limits where to look."""
        df = df.dropDuplicates(keys)
        if not self.exists(name):
            return df
        # Only stored keys that also occur in the new rows matter; the semi join lets a
        # small batch be broadcast, so the stored table is scanned but never shuffled.
        held = self.read(name) if partition is None else self.only(self.read(name), df, partition)
        present = held.select(*keys).join(df.select(*keys), on=keys, how="left_semi")
        return df.join(present.distinct(), on=keys, how="left_anti")

    def insert_ignore(self, name: str, df: DataFrame, keys: list[str], partition_by: list[str] | None = None) -> int:
        """Append the rows of ``df`` whose ``keys`` are not stored, one row for each key; return how many."""
        counter = Observation(f"inserted_{name}_{time.time_ns()}")
        self.append(name, self._unseen(name, df, keys).observe(counter, F.count(F.lit(1)).alias("rows")), partition_by)
        return int(counter.get.get("rows", 0))

    def insert_batch(self, name: str, df: DataFrame, keys: list[str], partition: str) -> None:
        """As ``insert_ignore``, for keys that can only be stored in the partition where their new rows belong.

        Only the partitions of the new rows are read. Their values come to the driver: keep them few, such as the dates of a batch.
        """
        self.append(name, self._unseen(name, df, keys, partition), [partition])

    @staticmethod
    def only(held: DataFrame, rows: DataFrame, partition: str) -> DataFrame:
        """Stored rows of the partitions that ``rows`` belong to, read without the others."""
        return held.where(F.col(partition).isin([r[0] for r in rows.select(partition).distinct().collect()]))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Write ``df`` in place of the stored partitions that it has rows for; the others stay untouched.

        A stop while partitions are exchanged can leave some out, so this is for rows that a rerun makes again.
        """
        if not self.exists(name):
            self.replace(name, df, partition_by)
            return
        (_gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self._current(name)))

    def clear(self, name: str, partition_by: list[str] | None = None) -> None:
        """Make an empty version of ``name`` the current one, if it is stored at all."""
        if self.exists(name):
            self.replace(name, self.read(name).limit(0), partition_by)
