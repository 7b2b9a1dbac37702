"""Decode event messages: one JSON object per message, by topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.functions.parse import flag_from_double, parse_iso_time

TOPIC_KIND = {"views": "view", "ads": "ad"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed fields of each message; ``decoded`` is false unless the payload is one JSON object and nothing else.

    The payload is parsed once as a map of raw field texts, which keeps NaN
    numbers (they become null) and distinguishes an object from other JSON.
    It stands in a list before an end mark, the payload's hash: Spark reads a value and ignores what follows, so text
    after the object only shows as a list that doesn't end as it should.
    """
    mark = F.xxhash64("payload").cast("string")
    parsed = F.from_json(F.concat(F.lit("["), "payload", F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    m = F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end"] == mark), F.get(parsed, F.lit(0)))
    kind = F.when(F.col("topic") == "views", "view").when(F.col("topic") == "ads", "ad")
    is_view = kind == "view"
    is_ad = kind == "ad"

    def field(name: str):
        return F.col("_m").getItem(name)

    def number(name: str):
        return field(name).try_cast("double")

    ws = number("watch_seconds")
    return (messages.withColumn("_m", m).select(
        "*",
        kind.alias("kind"),
        F.col("_m").isNotNull().alias("decoded"),
        F.when(is_view, field("event_id")).when(is_ad, field("ad_event_id")).alias("event_id"),
        field("user_id").alias("user_id"),
        field("content_id").alias("content_id"),
        F.when(is_ad, field("campaign_id")).alias("campaign_id"),
        F.when(is_view, field("event_type")).alias("event_type"),
        F.when(is_view & ~F.isnan(ws), ws.try_cast("decimal(10,2)")).alias("watch_seconds"),
        F.when(is_ad, flag_from_double(number("impression"))).alias("impression"),
        F.when(is_ad, flag_from_double(number("click"))).alias("click"),
        parse_iso_time(field("timestamp")).alias("event_time"),
    ).drop("_m"))


STREAM_DECODE_COLUMNS = ["msg_offset", "kind", "decoded", "event_id", "user_id", "content_id", "campaign_id",
                         "event_type", "watch_seconds", "impression", "click", "event_time"]
