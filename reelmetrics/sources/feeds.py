"""The raw feeds, read with a fixed all-text schema.

Every exported column is text exactly as the export wrote it; ``line_no`` is
the line's arrival position.  Nothing is inferred, so a blank or odd cell can
never change a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmetrics.session import stored

FEED_COLUMNS = {
    "users_raw": ["user_id", "subscription_type", "region", "device"],
    "content_raw": ["content_id", "genre", "language", "release_date", "duration"],
    "views_raw": ["event_id", "user_id", "content_id", "event_type", "watch_seconds", "timestamp"],
    "ads_raw": ["ad_event_id", "user_id", "content_id", "campaign_id", "impression", "click", "timestamp"],
    "subscriptions_raw": ["subscription_id", "user_id", "plan", "status", "start_date"],
    "support_raw": ["ticket_id", "user_id", "issue_type", "created_at"],
}

FEED_KEYS = {
    "users_raw": "user_id",
    "content_raw": "content_id",
    "views_raw": "event_id",
    "ads_raw": "ad_event_id",
    "subscriptions_raw": "subscription_id",
    "support_raw": "ticket_id",
}

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("task_id", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

ACK_SCHEMA = T.StructType([
    T.StructField("ack_id", T.LongType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("related_entity", T.StringType()),
    T.StructField("actor", T.StringType()),
    T.StructField("actor_role", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])


def feed_schema(feed: str) -> T.StructType:
    """All-text schema of a feed plus its ``line_no``."""
    fields = [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[feed]]
    return T.StructType(fields + [T.StructField("line_no", T.LongType())])


def _path(root: str, name: str, fmt: str) -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


def read_feed(spark: SparkSession, root: str, feed: str, fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read one raw feed with its fixed schema.

    ``fmt`` 'parquet' reads ``<root>/<feed>.parquet``; 'csv' reads the headered
    files of the export folder ``<root>/<feed>``, where cells may hold ``line_breaks``.
    """
    if fmt == "csv":
        return read_csv_export(spark, _path(root, feed, fmt), FEED_COLUMNS[feed], line_breaks)
    return spark.read.schema(feed_schema(feed)).parquet(_path(root, feed, fmt))


def read_csv_export(spark: SparkSession, folder: str, columns: list[str], line_breaks: bool = True) -> DataFrame:
    """The text ``columns`` of headered CSV files, with ``line_no``.

    Files without a ``line_no`` column are numbered by file name, then place in the file. Where quoted cells may hold
    ``line_breaks``, a file is read by one task; without them, many tasks share a large file. The number of rows in each
    piece of a file gives the first number of the next, so that no sort of the lines is needed.
    """
    lines = spark.read.options(header=True, multiLine=line_breaks, escape='"').csv(folder)
    if "line_no" in lines.columns:
        return lines.select(*columns, F.col("line_no").cast("long"))
    placed = stored(lines.select(*columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_piece"),
                                 F.monotonically_increasing_id().alias("_at")))
    pieces = placed.groupBy("_file", "_piece").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_start"))
    earlier = Window.orderBy("_file", "_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select("_file", "_piece", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_start") + 1).alias("_shift"))
    return placed.join(shifts, ["_file", "_piece"]).select(*columns, (F.col("_at") + F.col("_shift")).alias("line_no"))


def read_messages(spark: SparkSession, root: str, name: str = "feed_messages") -> DataFrame:
    """Event-stream messages as a batch table: those delivered, or 'topic_archive', the broker's archive."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(_path(root, name, "parquet"))


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(_path(root, "run_log", "parquet"))


def read_acks(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ACK_SCHEMA).parquet(_path(root, "alert_acks", "parquet"))


@dataclass
class Feeds:
    """The six raw feeds of one export."""

    users: DataFrame
    content: DataFrame
    views: DataFrame
    ads: DataFrame
    subscriptions: DataFrame
    support: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, fmt: str = "parquet", line_breaks: bool = True) -> "Feeds":
        return cls(*(read_feed(spark, root, f, fmt, line_breaks) for f in FEED_COLUMNS))

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(FEED_COLUMNS, (self.users, self.content, self.views, self.ads,
                                       self.subscriptions, self.support)))
