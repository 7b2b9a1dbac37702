"""Publish cleaned events as keyed JSON messages on the two topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"


def encode_events(views: DataFrame, ads: DataFrame) -> DataFrame:
    """(topic, key, value): one message per cleaned view and ad; value is the row as JSON.

    Numbers stay JSON numbers, nulls stay null and the event time is ISO-8601 UTC.
    """
    def encode(df: DataFrame, topic: str, key: str) -> DataFrame:
        cols = [c for c in df.columns if c != "ingested_at"]
        fields = [F.date_format("timestamp", ISO_UTC).alias("timestamp") if c == "timestamp" else F.col(c)
                  for c in cols]
        return df.select(F.lit(topic).alias("topic"), F.col(key).alias("key"),
                         F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("value"))
    return encode(views, "views", "event_id").unionByName(encode(ads, "ads", "ad_event_id"))


def publish(messages: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Write messages to a Kafka cluster (``fmt='kafka'``, ``target`` the brokers) or a file sink."""
    if fmt == "kafka":
        (messages.selectExpr("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).save())
    else:
        messages.write.mode("append").parquet(target)
