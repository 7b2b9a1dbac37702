import os
from decimal import Decimal

import duckdb
import pytest

from reelmetrics.plans import oracles, queries

TABLES = ["users_raw", "content_raw", "views_raw", "ads_raw", "subscriptions_raw", "support_raw"]


def _norm(v):
    if isinstance(v, (float, Decimal)):
        return round(float(v), 4)
    return v


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_query_matches_duckdb(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = con.execute(oracles.ORACLES[name]).fetchall()
    got = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    key = len(got[0]) and (lambda r: tuple(str(x) for x in r))
    assert len(got) == len(expected)
    assert sorted((tuple(_norm(x) for x in r) for r in got), key=key) == \
        sorted((tuple(_norm(x) for x in r) for r in expected), key=key)
