"""Lazy wiring of the batch pipeline for one export folder.

``Pipeline`` builds each stage on first use and keeps the resulting plan, so a
query that needs the marts and the anomalies shares one cleaning and one load
plan.  Nothing here runs a job: every attribute is a lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelmetrics.operators import cleaning, marts, timeseries
from reelmetrics.operators.warehouse import DIMENSIONS, FACT_TIMES, FACTS, Warehouse, dates_of_facts, dim_campaign
from reelmetrics.session import ensure_utc, run_concurrently, stored
from reelmetrics.sources.feeds import Feeds, read_acks, read_messages, read_run_log

# The reference time of the exported span: jobs that need "now" use it.
AS_OF = _dt.datetime(2026, 4, 1, 0, 0, 0)


class StoredOnUse(Warehouse):
    """A warehouse that stores each table when a step first asks for it, so that a report pays for its own tables only.

    ``columns`` names, for some tables, the only columns that the run reads: the others are neither shuffled nor stored.
    """

    def __init__(self, plans: Warehouse, columns: dict[str, list[str]] | None = None):
        self._plans = plans
        self._columns = columns or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in DIMENSIONS + FACTS:
            raise AttributeError(name)
        held = {fact: vars(self)[fact] for fact in FACTS if fact in vars(self)}
        if name == "dim_date" and len(held) == len(FACTS) and all(FACT_TIMES[fact] in table.columns for fact, table in held.items()):
            table = dates_of_facts(held)
        elif name == "dim_campaign" and "fact_ad" in held:
            table = dim_campaign(held["fact_ad"])
        else:
            table = getattr(self._plans, name)
        vars(self)[name] = stored(table.select(*self._columns.get(name, table.columns)))
        return vars(self)[name]

    def tables(self) -> dict[str, DataFrame]:
        """All tables, facts first: dates and campaigns are then read from them."""
        for names in (FACTS, DIMENSIONS):
            run_concurrently({name: (lambda n=name: getattr(self, n)) for name in names})
        return super().tables()


class Pipeline:
    def __init__(self, spark: SparkSession, feeds_dir: str, as_of: _dt.datetime = AS_OF,
                 ingested_at: _dt.datetime | None = None, materialize: bool = False,
                 columns: dict[str, list[str]] | None = None):
        """``materialize`` stores each warehouse table that is used, once, for runs that write or read many of them.

        Of the tables in ``columns`` it stores these columns alone.
        """
        ensure_utc(spark)
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.as_of = as_of
        self._shared: dict[str, DataFrame] = {}
        self.materialize = materialize
        self.columns = columns
        self.ingested_at = ingested_at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)

    def shared(self, name: str, build) -> DataFrame:
        """A small intermediate that several steps read, materialised once per pipeline."""
        if name not in self._shared:
            self._shared[name] = stored(build())
        return self._shared[name]

    # -- inputs ------------------------------------------------------------
    @cached_property
    def feeds(self) -> Feeds:
        return Feeds.read(self.spark, self.feeds_dir)

    @cached_property
    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.feeds_dir)

    @cached_property
    def run_log(self) -> DataFrame:
        return read_run_log(self.spark, self.feeds_dir)

    @cached_property
    def acks(self) -> DataFrame:
        return read_acks(self.spark, self.feeds_dir)

    # -- silver ------------------------------------------------------------
    @cached_property
    def annotated(self) -> cleaning.Annotated:
        return cleaning.annotate_all(self.feeds, stored if self.materialize else None, events_too=False)

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        return {feed: cleaning.clean_table(df, feed, self.ingested_at)
                for feed, df in self.annotated.tables.items()}

    # -- warehouse and marts ----------------------------------------------
    @cached_property
    def warehouse(self) -> Warehouse:
        wh = Warehouse.build(self.clean, self.ingested_at)
        return StoredOnUse(wh, self.columns) if self.materialize else wh

    @cached_property
    def marts(self) -> dict[str, DataFrame]:
        return marts.build_all(self.warehouse)

    def mart(self, name: str) -> DataFrame:
        return marts.BUILDERS[name](self.warehouse)

    # -- models --------------------------------------------------------------
    @cached_property
    def engagement_anomalies(self) -> DataFrame:
        return timeseries.engagement_anomalies(self.mart("mart_watch_time"))

    @cached_property
    def ad_anomalies(self) -> DataFrame:
        return timeseries.ad_anomalies(self.mart("mart_ad_performance"))

    @cached_property
    def content_surges(self) -> DataFrame:
        return timeseries.content_surges(self.warehouse.fact_view)

    @cached_property
    def forecast(self) -> DataFrame:
        return timeseries.watch_time_forecast(self.mart("mart_watch_time"))
