import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from helpers import CONTENT, USERS, warehouse
from reelmetrics.operators.warehouse import DIMENSIONS, FACTS, PARTITIONING, TABLE_KEYS
from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.decode import decode_messages
from reelmetrics.streaming.loader import StreamLoader, exported_messages, message_stream, run_stream, stream_metrics

T0 = dt.datetime(2026, 3, 20)


def _view(event_id, user="U1", ts="2026-03-20T10:00:00+00:00", ws=12.5):
    return json.dumps({"event_id": event_id, "user_id": user, "content_id": "C1", "event_type": "play",
                       "watch_seconds": ws, "timestamp": ts})


def _messages():
    ad = ('{"ad_event_id": "A9", "user_id": "U1", "content_id": "C1", "campaign_id": "CMP-X", '
          '"impression": 1.0, "click": NaN, "timestamp": "2026-03-21T00:00:00+00:00"}')
    payloads = [("views", _view("V100")), ("views", _view("V100")), ("views", _view("V1")),
                ("views", '{"event_id": "V7", "user_'), ("views", None), ("views", _view("V101", user="U9")),
                ("ads", ad), ("views", _view("V102", ts="2026-05-01T00:00:00+00:00")),
                ("views", _view("V103", ts="yesterday"))]
    return [(i + 1, topic, 0, None, p, T0) for i, (topic, p) in enumerate(payloads)]


def _store(spark):
    wh = warehouse(spark, users_raw=USERS, content_raw=CONTENT,
                   views_raw=[("V1", "U1", "C1", "play", "5", "2026-01-01 00:00:00", 1)],
                   ads_raw=[("A1", "U1", "C1", "CMP-X", "1", "0", "2026-01-01 00:00:00", 1)])
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for name in DIMENSIONS + FACTS:
        store.insert_ignore(name, getattr(wh, name), [TABLE_KEYS[name]], PARTITIONING.get(name))
    return store


def test_decode_flags_and_nan(spark):
    df = decode_messages(spark.createDataFrame(_messages(), MESSAGE_SCHEMA)).orderBy("msg_offset").collect()
    assert [r.decoded for r in df][:5] == [True, True, True, False, False]
    assert df[6].impression == 1 and df[6].click is None and df[6].kind == "ad"
    assert str(df[0].watch_seconds) == "12.50"


def _final(store):
    views = sorted(r.event_id for r in store.read("fact_view").where(F.col("source_file") == "kafka_stream")
                   .collect())
    dead = sorted((r.msg_offset, r.error) for r in store.read("dead_letters").collect())
    metrics = sorted(tuple(r) for r in stream_metrics(store).collect())
    return views, dead, metrics


def test_stream_replay_and_restart_give_same_tables(spark):
    messages = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    once = _store(spark)
    StreamLoader(once).process(messages, 0)
    expected = _final(once)
    assert expected[0] == ["V100", "V102"]
    assert [e for _, e in expected[1]] == ["bad_json", "bad_json", "unknown_reference", "bad_timestamp"]
    assert ("views", 8, 2, 2, 4) in expected[2]
    StreamLoader(once).process(messages, 0)
    assert _final(once) == expected

    source = tempfile.mkdtemp(prefix="messages-")
    rows = _messages()
    for part, chunk in enumerate([rows[:3], rows[3:6], rows[6:]]):
        spark.createDataFrame(chunk, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{source}/part={part}")
    split = _store(spark)
    checkpoint = tempfile.mkdtemp(prefix="ckpt-")
    files = sorted(p for p in __import__("glob").glob(f"{source}/part=*/*.parquet"))
    flat = tempfile.mkdtemp(prefix="flat-")
    import shutil
    shutil.copy(files[0], f"{flat}/m0.parquet")
    stream = message_stream(spark, flat, max_files_per_trigger=1)
    run_stream(spark, stream, StreamLoader(split), checkpoint)
    for i, f in enumerate(files[1:], start=1):
        shutil.copy(f, f"{flat}/m{i}.parquet")
    run_stream(spark, message_stream(spark, flat, max_files_per_trigger=1), StreamLoader(split), checkpoint)
    assert _final(split) == expected


def test_exported_messages_are_read_from_one_file_and_from_a_folder_of_files(spark, tmp_path):
    rows = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    rows.repartition(3).write.parquet(str(tmp_path / "folder" / "feed_messages.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "written"))
    (tmp_path / "file").mkdir()
    next((tmp_path / "written").glob("part-*.parquet")).rename(tmp_path / "file" / "feed_messages.parquet")
    for form in ("file", "folder"):
        rows.write.parquet(str(tmp_path / form / "topic_archive.parquet"))  # another table, which isn't part of the stream
        seen = []
        query = (exported_messages(spark, str(tmp_path / form)).writeStream.trigger(availableNow=True)
                 .option("checkpointLocation", str(tmp_path / f"{form}_checkpoint"))
                 .foreachBatch(lambda batch, _: seen.extend(r["msg_offset"] for r in batch.collect())).start())
        query.awaitTermination()
        assert sorted(seen) == list(range(1, 10))


def test_stream_without_messages_has_empty_metrics(spark, tmp_path):
    store = _store(spark)
    (tmp_path / "messages").mkdir()
    run_stream(spark, message_stream(spark, str(tmp_path / "messages")), StreamLoader(store), str(tmp_path / "checkpoint"))
    assert stream_metrics(store).collect() == []


def test_dead_letters_follow_after_a_time_without_messages(spark):
    messages = spark.createDataFrame(_messages(), MESSAGE_SCHEMA)
    quiet, busy = _store(spark), _store(spark)
    StreamLoader(quiet).keep_logs()
    assert quiet.read("dead_letters").count() == 0
    for store in (quiet, busy):
        StreamLoader(store).process(messages, 0)
    assert _final(quiet) == _final(busy)
    for log in ("dead_letters", "stream_outcomes"):
        assert sorted(quiet.read(log).dtypes) == sorted(busy.read(log).dtypes)
