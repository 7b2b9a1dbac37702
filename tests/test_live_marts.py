"""The stream's index of event ids, its logs and the marts that it keeps current, on made-up messages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from reelmetrics.operators import marts
from reelmetrics.session import shared_dir
from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.sources.key_index import KeyIndex
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.decode import decode_messages
from reelmetrics.streaming.loader import StreamLoader, reset_stream, stream_metrics
from test_streaming import T0, _store, _view


def test_a_lookup_reads_as_much_however_long_the_history_is(spark):
    read = []
    for history in (2_000, 20_000):
        index = KeyIndex(TableStore(spark, shared_dir(spark, "index")), "ids", ["id"], rows_per_part=100)
        index.build(spark.range(history).select("id", F.lit(None).alias("load")))
        asked = spark.createDataFrame([(5,), (7,), (-1,)], "id long")
        assert [r.id for r in index.missing(asked).collect()] == [-1]
        read.append(index.near(asked).count())
        index.add(asked, "b1")
        assert index.missing(asked).count() == 0 and [r.id for r in index.missing(asked, "b1").collect()] == [-1]
    assert max(read) < 3 * 160


@pytest.mark.parametrize("payload, good", [
    ('{"event_id": "V1", "watch_seconds": NaN}', True), (' {"event_id": "V1"} ', True), ("{'event_id': 'V1'}", False), ('{"event_id": "V1"} x', False),
    ('{"event_id": "V1"}]', False), ('{"event_id": "V1"},{"end":""}]', False), ('{"event_id": "V1"},{"a":1}', False), ("[]", False), ("7", False), ("", False), (None, False)])
def test_only_one_json_object_is_decoded(spark, payload, good):
    row = decode_messages(spark.createDataFrame([(1, "views", 0, None, payload, T0)], MESSAGE_SCHEMA)).first()
    assert row.decoded == good and (row.event_id == "V1") == good


def test_a_new_checkpoint_logs_loaded_events_as_duplicates(spark):
    store = _store(spark)
    first, second = (spark.createDataFrame([(o, "views", 0, None, _view("V300"), T0)], MESSAGE_SCHEMA) for o in (1, 2))
    StreamLoader(store).process(first, 0, "one checkpoint")
    StreamLoader(store).process(second, 0, "another")
    assert stream_metrics(store).first().asDict() == {"topic": "views", "messages": 2, "loaded": 1, "duplicates_skipped": 1, "dead_lettered": 0}
    reset_stream(store)
    assert stream_metrics(store).count() == 0


def _ad(event_id, when):
    return json.dumps({"ad_event_id": event_id, "user_id": "U2", "content_id": "C1", "campaign_id": "CMP-X", "impression": 1.0, "click": 0.0, "timestamp": when})
