"""Effectively-once loading of the event stream into the warehouse.

``classify_batch`` is the per-batch logic as a plain DataFrame function; the
Structured Streaming job runs it in ``foreachBatch`` with a checkpoint, so
offsets commit only after the batch's writes.  Every streamed row carries its
``stream_batch_id`` (the stream's own id and the batch number): a batch replayed after a failure ignores its own earlier
rows when it decides what is new, classifies every message exactly as the first
attempt did, and its insert-only writes add nothing twice.

What a batch reads doesn't grow with the history: an index of loaded ids tells new events from old ones, and facts and logs
are compared within the dates of the batch alone.
"""

from __future__ import annotations

import datetime as _dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmetrics.functions.numeric import date_key, surrogate_key
from reelmetrics.operators.warehouse import calendar
from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.sources.key_index import KeyIndex
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.decode import decode_messages

STREAM_SOURCE = "kafka_stream"
TOPICS = {"views": ("view", "fact_view", "event_id"), "ads": ("ad", "fact_ad", "ad_event_id")}
# Offsets restart in every topic and partition.
MESSAGE_KEY = ["topic", "msg_partition", "msg_offset"]
# Which of several messages of one event counts as the first: as delivered, and as published.
DELIVERY_ORDER = ("msg_offset", "msg_partition")
PUBLISHING_ORDER = ("published_at", "msg_partition", "msg_offset")
LETTER_COLUMNS = ("topic string, msg_partition int, msg_offset long, payload string, error string, published_on date, "
                  "failed_at timestamp, stream_batch_id string")
OUTCOME_COLUMNS = "topic string, msg_partition int, msg_offset long, event_id string, outcome string, published_on date, stream_batch_id string"
# Marks the rows that a replay of the archive restores.
REPLAY_BATCH = -2
EVENT_INDEX = "loaded_events"
DEAD_LETTERS = "dead_letters"
OUTCOMES = "stream_outcomes"
REPLAY_OUTCOMES = "replay_outcomes"
VIEW_FACT_COLUMNS = ["event_id", "user_id", "content_id", "device_name", "region", "date_key", "event_timestamp",
                     "event_type", "watch_seconds", "source_file"]
AD_FACT_COLUMNS = ["ad_event_id", "user_id", "content_id", "campaign_id", "region", "date_key", "event_timestamp",
                   "impression", "click", "source_file"]


def _known(df: DataFrame, col: str, ids: DataFrame, flag: str) -> DataFrame:
    known = ids.select(F.col(ids.columns[0]).alias("_id"), F.lit(True).alias(flag))
    # Missing ids match nothing; each gets a text of its own, so that they don't all meet in one task.
    missing = F.concat(F.lit("\0"), F.col("msg_offset").cast("string"))
    return (df.withColumn("_id", F.coalesce(F.col(col), missing)).join(known, on="_id", how="left").drop("_id")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def classify_batch(messages: DataFrame, dim_user: DataFrame, dim_content: DataFrame, dim_campaign: DataFrame,
                   loaded_ids: DataFrame, first_by: tuple[str, ...] = DELIVERY_ORDER) -> DataFrame:
    """Decode and classify messages: ``outcome`` is 'loaded', 'duplicate' or a dead-letter reason.

    ``loaded_ids`` holds ``(topic, event_id)`` already in the facts (batch loads
    and earlier stream batches).  Within the batch the first message per id in the order ``first_by``
    wins; a ``min`` aggregate finds it, so a hot id never gathers in one task.
    """
    d = decode_messages(messages)
    d = _known(d, "user_id", dim_user.select("user_id"), "_user_ok")
    d = _known(d, "content_id", dim_content.select("content_id"), "_content_ok")
    d = _known(d, "campaign_id", dim_campaign.select("campaign_id"), "_campaign_ok")
    missing_id = F.col("event_id").isNull() | (F.trim(F.col("event_id")) == "")
    unknown = ~F.col("_user_ok") | ~F.col("_content_ok") | ((F.col("kind") == "ad") & ~F.col("_campaign_ok"))
    error = (F.when(~F.col("decoded") | F.col("kind").isNull(), "bad_json").when(missing_id, "missing_id")
             .when(F.col("event_time").isNull(), "bad_timestamp").when(unknown, "unknown_reference"))
    d = d.withColumn("error", error)
    valid = d.where(F.col("error").isNull())
    firsts = (valid.groupBy("topic", "event_id").agg(F.min(F.struct(*first_by)).alias("_m"))
              .select("topic", "_m.msg_partition", "_m.msg_offset", F.lit(True).alias("_first")))
    batch_ids = d.select("topic", "event_id").where(F.col("event_id").isNotNull()).distinct()
    seen = (loaded_ids.select("topic", "event_id").join(batch_ids, on=["topic", "event_id"], how="left_semi")
            .distinct().withColumn("_seen", F.lit(True)))
    d = (d.join(firsts, on=MESSAGE_KEY, how="left").join(seen, on=["topic", "event_id"], how="left"))
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(F.coalesce(F.col("_seen"), F.lit(False)) | ~F.coalesce(F.col("_first"), F.lit(False)),
                     "duplicate")
               .otherwise("loaded"))
    return d.withColumn("outcome", outcome).drop("_user_ok", "_content_ok", "_campaign_ok", "_first", "_seen")


def view_facts(classified: DataFrame, dim_user: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Stream view facts from loaded view messages; device and region from the stored profile."""
    loaded = classified.where((F.col("outcome") == "loaded") & (F.col("kind") == "view"))
    users = dim_user.select("user_id", F.col("device").alias("device_name"), "region")
    rows = loaded.join(users, on="user_id", how="inner")
    return rows.select(
        "event_id", "user_id", "content_id", "device_name", "region",
        surrogate_key("user_id").alias("user_key"), surrogate_key("content_id").alias("content_key"),
        surrogate_key("device_name").alias("device_key"), surrogate_key("region").alias("geography_key"),
        date_key("event_time").alias("date_key"), F.col("event_time").alias("event_timestamp"),
        "event_type", "watch_seconds", F.lit(STREAM_SOURCE).alias("source_file"),
        F.current_timestamp().alias("loaded_at"),
        F.lit(batch_id).cast("string").alias("stream_batch_id"), "msg_offset")


def ad_facts(classified: DataFrame, dim_user: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Stream ad facts from loaded ad messages; flags as decoded, no click repair."""
    loaded = classified.where((F.col("outcome") == "loaded") & (F.col("kind") == "ad"))
    rows = loaded.join(dim_user.select("user_id", "region"), on="user_id", how="inner")
    return rows.select(
        F.col("event_id").alias("ad_event_id"), "user_id", "content_id", "campaign_id", "region",
        surrogate_key("user_id").alias("user_key"), surrogate_key("content_id").alias("content_key"),
        surrogate_key("campaign_id").alias("campaign_key"), surrogate_key("region").alias("geography_key"),
        date_key("event_time").alias("date_key"), F.col("event_time").alias("event_timestamp"),
        "impression", "click", F.lit(STREAM_SOURCE).alias("source_file"), F.current_timestamp().alias("loaded_at"),
        F.lit(batch_id).cast("string").alias("stream_batch_id"), "msg_offset")


def dead_letters(classified: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Messages that cannot be loaded, with the raw payload as received and the reason."""
    return classified.where(F.col("error").isNotNull()).select(
        *MESSAGE_KEY, "payload", "error", "published_on", F.current_timestamp().alias("failed_at"),
        F.lit(batch_id).cast("string").alias("stream_batch_id"))


def new_dates(facts: list[DataFrame], dim_date: DataFrame) -> DataFrame:
    """Calendar rows for event dates not yet in the date dimension."""
    dates = facts[0].select(F.to_date("event_timestamp").alias("full_date"))
    for f in facts[1:]:
        dates = dates.unionByName(f.select(F.to_date("event_timestamp").alias("full_date")))
    fresh = dates.distinct().join(dim_date.select("full_date"), on="full_date", how="left_anti")
    return calendar(fresh)


def event_index(store: TableStore) -> KeyIndex:
    """The index of all event ids in the stored facts; made from them if it doesn't exist."""
    index = KeyIndex(store, EVENT_INDEX, ["topic", "event_id"])
    if not index.exists():
        index.build(_fact_ids({table: store.read(table) for _, table, _ in TOPICS.values()}))
    return index


def _fact_ids(facts: dict[str, DataFrame]) -> DataFrame:
    parts = [facts[table].select(F.lit(topic).alias("topic"), F.col(key).alias("event_id"), F.col("stream_batch_id").alias("load"))
             for topic, (_, table, key) in TOPICS.items() if table in facts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def index_loaded(store: TableStore, facts: dict[str, DataFrame]) -> None:
    """Tells the index, if there is one, of facts that a batch job has loaded."""
    index = KeyIndex(store, EVENT_INDEX, ["topic", "event_id"])
    if index.exists() and any(table in facts for _, table, _ in TOPICS.values()):
        index.add(index.missing(_fact_ids(facts)))


def reset_stream(store: TableStore) -> None:
    """Empties the logs of the stream, and makes the index anew from the stored facts."""
    for name in (DEAD_LETTERS, OUTCOMES, REPLAY_OUTCOMES):
        store.clear(name, ["published_on"])
    if store.exists(EVENT_INDEX):
        KeyIndex(store, EVENT_INDEX, ["topic", "event_id"]).build(_fact_ids({table: store.read(table) for _, table, _ in TOPICS.values()}))


@dataclass
class Added:
    """Facts that one batch has added, and the name of the batch."""

    views: DataFrame
    ads: DataFrame
    load: str


class StreamLoader:
    """Loads event messages into a warehouse store, batch by batch.

    Tables written: ``fact_view`` and ``fact_ad`` (append, unseen ids),
    ``dim_date`` (append, unseen dates), ``dead_letters`` and
    ``stream_outcomes`` (append, unseen offsets), each batch in that order.
    ``on_batch`` callbacks receive ``(store, added)`` after
    the writes, to keep running aggregates current.  ``first_by`` orders the
    messages of one event, and ``log`` names the table of outcomes.
    """

    def __init__(self, store: TableStore, on_batch=None, first_by: tuple[str, ...] = DELIVERY_ORDER,
                 log: str = OUTCOMES):
        self.store = store
        self.first_by = first_by
        self.log = log
        self.on_batch = list(on_batch or [])

    def keep_logs(self) -> None:
        """Makes the logs that don't exist because no message has come yet, so that reports find no rows instead of no table."""
        for name, columns in ((DEAD_LETTERS, LETTER_COLUMNS), (self.log, OUTCOME_COLUMNS)):
            if not self.store.exists(name):
                self.store.append(name, self.store.spark.createDataFrame([], columns), ["published_on"])

    def process(self, messages: DataFrame, batch_id: int, stream_id: str = "") -> None:
        """Load one batch; ``stream_id`` tells the batches of different checkpoints apart."""
        st, load = self.store, f"{stream_id}:{batch_id}"
        # The day of publication is the same in each delivery of a message: its log entries can only lie there.
        published_on = F.coalesce(F.to_date("published_at"), F.lit(_dt.date(1970, 1, 1)))
        messages = messages.withColumn("published_on", published_on).persist()
        index = event_index(st)
        dim_user, dim_content, dim_campaign = st.read("dim_user"), st.read("dim_content"), st.read("dim_campaign")
        loaded = index.near(decode_messages(messages).where(F.col("event_id").isNotNull()), load)
        classified = classify_batch(messages, dim_user, dim_content, dim_campaign, loaded, self.first_by).persist()
        try:
            views = view_facts(classified, dim_user, load)
            ads = ad_facts(classified, dim_user, load)
            dates = new_dates([views, ads], st.read("dim_date")).withColumn("loaded_by", F.lit("stream"))
            st.insert_ignore("dim_date", dates, ["date_key"])
            st.insert_batch("fact_view", views, ["event_id"], "date_key")
            st.insert_batch("fact_ad", ads, ["ad_event_id"], "date_key")
            st.insert_batch(DEAD_LETTERS, dead_letters(classified, load), MESSAGE_KEY, "published_on")
            st.insert_batch(self.log, classified.select(
                *MESSAGE_KEY, "event_id", "outcome", "published_on", F.lit(load).alias("stream_batch_id")),
                MESSAGE_KEY, "published_on")
            added = [st.only(st.read(table), rows, "date_key").where(F.col("stream_batch_id") == load)
                     for table, rows in (("fact_view", views), ("fact_ad", ads))] if self.on_batch else []
            # The classified messages were found with the index. Writing to it makes Spark drop them from its cache, so this
            # comes when nothing needs them any more.
            index.add(classified.where(F.col("outcome") == "loaded"), load)
            for callback in self.on_batch:
                callback(st, Added(*added, load))
        finally:
            classified.unpersist()
            messages.unpersist()


def message_stream(spark: SparkSession, source: str, fmt: str = "parquet", options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The message stream from the earliest offset.

    ``fmt`` 'parquet' reads message files under ``source`` (``options`` may set
    a ``pathGlobFilter``); 'kafka' subscribes to the ``views`` and ``ads``
    topics of the brokers in ``source`` and maps records to message columns.
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
               .option("subscribe", "views,ads").option("startingOffsets", "earliest")
               .options(**(options or {})).load())
        return raw.select(F.col("offset").alias("msg_offset"), "topic", F.col("partition").alias("msg_partition"),
                          F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("payload"),
                          F.col("timestamp").alias("published_at"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def exported_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``feed_messages`` of an export as a stream; the table may be one file or a folder of files."""
    # A stream takes the name of a single file only as a pattern.
    return message_stream(spark, f"{folder.rstrip('/')}/feed_messages.parque[t]")


def run_stream(spark: SparkSession, stream: DataFrame, loader: StreamLoader, checkpoint: str,
               available_now: bool = True, timeout_s: float | None = None):
    """Run the loader over the stream with a checkpoint; return the finished query.

    With ``available_now`` the query processes everything available and stops,
    which is how a scheduled catch-up (or a test) runs it; otherwise it runs
    until stopped.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        # Each checkpoint keeps the id of its stream, which stays the same when the stream goes on after a stop.
        stream_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        loader.process(batch, batch_id, stream_id)

    writer = (stream.writeStream.foreachBatch(load)
              .option("checkpointLocation", checkpoint).queryName(f"stream_loader_{abs(hash(checkpoint))}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now and not query.awaitTermination(timeout_s) and timeout_s is not None:
        query.stop()
        raise TimeoutError(f"the stream was not loaded within {timeout_s} s; a rerun goes on from its checkpoint")
    if available_now:
        loader.keep_logs()
    return query


def replay_archive(store: TableStore, archive: DataFrame) -> DataFrame:
    """Restore the streamed facts from archived topics after a full reload; return the outcome of each message.

    Equal archived copies are one message. All restored rows carry one batch number, so running it again, also after a
    stop halfway, adds only what is missing.
    """
    loader = StreamLoader(store, first_by=PUBLISHING_ORDER, log=REPLAY_OUTCOMES)
    loader.process(archive.dropDuplicates(MESSAGE_KEY), REPLAY_BATCH)
    failed = ~F.col("outcome").isin("loaded", "duplicate")
    return store.read(REPLAY_OUTCOMES).select(
        *MESSAGE_KEY, "event_id", F.when(failed, "dead_letter").otherwise(F.col("outcome")).alias("outcome"),
        F.when(failed, F.col("outcome")).alias("error"))


def stream_metrics(store: TableStore) -> DataFrame:
    """Per topic: messages, loaded, duplicates skipped and dead letters, from the outcome log."""
    outcomes = store.read(OUTCOMES)
    return (outcomes.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("outcome") == "loaded").cast("long").alias("loaded"),
                 F.count_if(F.col("outcome") == "duplicate").cast("long").alias("duplicates_skipped"),
                 F.count_if(~F.col("outcome").isin("loaded", "duplicate")).cast("long").alias("dead_lettered")))


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
