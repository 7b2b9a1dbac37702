"""What a load and a report read and write: only the tables they need, and each row once."""

from helpers import CONTENT, USERS, feeds, partial_warehouse, values, warehouse
from pyspark.sql import functions as F

from reelmetrics.operators.warehouse import DIMENSIONS, FACTS, TABLE_KEYS, dates_of_facts
from reelmetrics.plans.context import Pipeline
from reelmetrics.plans.jobs import load_table, write_warehouse
from reelmetrics.sources.feeds import MESSAGE_SCHEMA
from reelmetrics.sources.store import TableStore
from reelmetrics.streaming.loader import EVENT_INDEX, StreamLoader

VIEWS = [("E1", "U1", "C1", "play", "60", "2026-01-01 10:00:00", 1), ("E1", "U2", "C1", "play", "9", "2026-01-09 10:00:00", 2),
         ("E2", "U2", "C2", "complete", "30", "2026-01-02 10:00:00", 3)]
ADS = [("A1", "U1", "C1", "K1", "1", "0", "2026-01-03 10:00:00", 1)]
TABLES = {"users_raw": USERS, "content_raw": CONTENT, "views_raw": VIEWS, "ads_raw": ADS}


def test_one_fact_loads_without_the_others(spark, tmp_path):
    wh = warehouse(spark, **TABLES)
    needed = {name: getattr(wh, name) for name in DIMENSIONS + ["fact_view"] if name not in ("dim_date", "dim_campaign")}
    loaded = load_table(partial_warehouse(**needed), "fact_view", TableStore(spark, str(tmp_path)))
    assert sorted(values(loaded.select("event_id", "date_key"))) == [("E1", 20260101), ("E2", 20260102)]


def test_a_report_stores_only_its_own_tables(spark):
    pipeline = Pipeline(spark, "", materialize=True)
    pipeline.feeds = feeds(spark, **TABLES)
    assert pipeline.mart("mart_content_performance").count() == 2
    assert {name for name in DIMENSIONS + FACTS if name in vars(pipeline.warehouse)} == {"dim_content", "fact_view"}


def test_stored_tables_equal_the_planned_ones(spark):
    pipeline = Pipeline(spark, "", materialize=True)
    pipeline.feeds = feeds(spark, **TABLES)
    planned, kept = warehouse(spark, **TABLES), pipeline.warehouse.tables()
    for name in DIMENSIONS + FACTS:
        columns = [c for c in getattr(planned, name).columns if c != "loaded_at"]
        key = TABLE_KEYS[name]
        assert values(kept[name].select(*columns).orderBy(key)) == values(getattr(planned, name).select(*columns).orderBy(key)), name


def test_dates_come_from_all_facts(spark):
    wh = warehouse(spark, **TABLES)
    found = dates_of_facts({name: getattr(wh, name) for name in FACTS})
    assert sorted(r["date_key"] for r in found.collect()) == [20260101, 20260102, 20260103]


def test_derived_columns_are_made_again(spark, tmp_path):
    rows = spark.range(4).select("id", (F.col("id") % 2).alias("day"), (F.col("id") * 3).alias("triple"))
    stored = TableStore(spark, str(tmp_path)).replace("t", rows, ["day"], {"triple": F.col("id") * 3})
    assert sorted(values(stored.select("id", "day", "triple"))) == [(0, 0, 0), (1, 1, 3), (2, 0, 6), (3, 1, 9)]


def test_a_batch_writes_the_index_last(spark, tmp_path):
    """Its messages were looked up in the index, so that writing to it earlier would have them classified again."""
    written = []

    class Noted(TableStore):
        def append(self, name, df, partition_by=None):
            written.append(name)
            super().append(name, df, partition_by)

    store = Noted(spark, str(tmp_path))
    write_warehouse(spark, warehouse(spark, **TABLES), store)
    # A made-up event.
    payload = '{"event_id": "E3", "user_id": "U1", "content_id": "C1", "event_type": "play", "watch_seconds": 5, "timestamp": "2026-01-04T10:00:00"}'
    messages = spark.createDataFrame([(1, "views", 0, "U1", payload, None)], MESSAGE_SCHEMA)
    StreamLoader(store).process(messages, 0)
    assert written[-1] == EVENT_INDEX
    assert store.read("fact_view").count() == 3
