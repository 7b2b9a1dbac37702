"""Session helpers: a tuned local session, UTC enforcement and the shared folder."""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on.  Times in the feeds are UTC and all date
# arithmetic must not depend on the machine's zone.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}
# Rows take many times the memory that their Parquet files take on disk.  Spark decides by the files' size times this
# factor whether to broadcast a table, which the driver has to hold whole.
ROWS_TO_FILE_SIZE = "20"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "reelmetrics",
                  extra: dict | None = None) -> SparkSession:
    """A session configured for the jobs; on a cluster pass the cluster's master."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: dates of events are UTC calendar dates.

    Also lets Spark judge stored tables by the size of their rows, unless the session has a factor of its own.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if float(spark.conf.get("spark.sql.sources.fileCompressionFactor", "1.0")) == 1:
        spark.conf.set("spark.sql.sources.fileCompressionFactor", ROWS_TO_FILE_SIZE)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None)


def _ensure_checkpoint_dir(spark: SparkSession) -> str:
    base = _checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmetrics-"))
        base = _checkpoint_dir(spark)
    return base


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used for small intermediates that several later steps read, so each step
    starts from stored rows instead of re-running the plan that made them.
    """
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: each later step reads only the columns that it needs."""
    folder = shared_dir(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder for one run.

    The shared folder comes from ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a folder of its own, which then becomes the
    checkpoint folder as well.
    """
    base = _ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/reelmetrics/{purpose}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict[str, object], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions as concurrent jobs of one session; return their results.

    Spark schedules jobs submitted from several threads side by side, so small
    independent writes overlap instead of queueing behind one another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
