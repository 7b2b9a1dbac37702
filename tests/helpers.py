"""Small made-up feeds for the tests."""

from dataclasses import fields

from reelmetrics.operators import cleaning
from reelmetrics.operators.warehouse import Warehouse
from reelmetrics.sources.feeds import FEED_COLUMNS, Feeds, feed_schema


def feeds(spark, **tables) -> Feeds:
    rows = {name: tables.get(name, []) for name in FEED_COLUMNS}
    return Feeds(*(spark.createDataFrame(r, feed_schema(name)) for name, r in rows.items()))


def warehouse(spark, **tables) -> Warehouse:
    ann = cleaning.annotate_all(feeds(spark, **tables))
    clean = {feed: cleaning.clean_table(df, feed) for feed, df in ann.tables.items()}
    return Warehouse.build(clean)


USERS = [("U1", "Free", "North", "TV", 1), ("U2", "Free", "South", "Web", 2), ("U3", "Basic", "East", "TV", 3)]
CONTENT = [("C1", "Drama", "en", "2025-01-01", "10", 1), ("C2", "Comedy", "en", "2025-01-01", "0", 2)]


def partial_warehouse(**tables) -> Warehouse:
    """A warehouse with only the tables that a test needs."""
    return Warehouse(**{f.name: tables.get(f.name) for f in fields(Warehouse)})


def values(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]
