import datetime as dt

from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.streaming.loader import PUBLISHING_ORDER, REPLAY_BATCH, StreamLoader, replay_archive
from test_streaming import _store, _view


def _archive(spark):
    """Made up: offsets restart in each partition, and the first published message of V200 has the higher offset."""
    at = dt.datetime(2026, 3, 20)
    rows = [(5, "views", 0, None, _view("V200"), at), (1, "views", 1, None, _view("V200"), at + dt.timedelta(hours=1)),
            (1, "views", 1, None, _view("V200"), at + dt.timedelta(hours=1)), (1, "views", 0, None, _view("V1"), at),
            (2, "views", 0, None, None, at), (2, "views", 1, None, _view("V201", user="U9"), at), (3, "views", 1, None, _view("V202"), at)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


EXPECTED = {("views", 0, 5, "V200", "loaded", None), ("views", 1, 1, "V200", "duplicate", None),
            ("views", 0, 1, "V1", "duplicate", None), ("views", 0, 2, None, "dead_letter", "bad_json"),
            ("views", 1, 2, "V201", "dead_letter", "unknown_reference"), ("views", 1, 3, "V202", "loaded", None)}


def _counts(store):
    return [store.read(name).count() for name in ("fact_view", "fact_ad", "dim_date", "dead_letters", "replay_outcomes")]


def test_replay_restores_each_event_once_and_can_run_again(spark):
    store = _store(spark)
    rows = replay_archive(store, _archive(spark)).collect()
    assert len(rows) == 6 and {tuple(r) for r in rows} == EXPECTED
    before = _counts(store)
    assert before[0] == 3 and before[3] == 2
    assert {tuple(r) for r in replay_archive(store, _archive(spark)).collect()} == EXPECTED and _counts(store) == before


def test_replay_goes_on_after_a_stop_between_two_writes(spark):
    store, whole = _store(spark), _store(spark)
    replay_archive(whole, _archive(spark))

    class Stopped(StreamLoader):
        def __init__(self, store):
            super().__init__(store, first_by=PUBLISHING_ORDER, log="replay_outcomes")
            self.store = self

        def __getattr__(self, name):
            return getattr(store, name)

        def insert_batch(self, name, *args):
            if name == "dead_letters":
                raise InterruptedError
            store.insert_batch(name, *args)

    try:
        Stopped(store).process(_archive(spark).dropDuplicates(["topic", "msg_partition", "msg_offset"]), REPLAY_BATCH)
    except InterruptedError:
        pass
    assert not store.exists("dead_letters")
    assert {tuple(r) for r in replay_archive(store, _archive(spark)).collect()} == EXPECTED
    assert _counts(store) == _counts(whole)
