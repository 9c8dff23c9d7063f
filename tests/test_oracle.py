"""Each job with a DuckDB statement returns the same multiset of rows."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from refinery.plans import jobs
from refinery.plans.sql import statements
from refinery.sources.tables import TableStore

TABLES = ("shop_orders", "shop_customers", "extract_lines")
SQL = statements()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, duck, name):
    folder, con = duck
    fn = getattr(jobs, name)
    df = fn(spark, folder, TableStore.fresh(spark)) if "store" in fn.__code__.co_varnames else fn(spark, folder)
    got = _rows(df.collect())
    res = con.execute(SQL[name])
    cols = [d[0] for d in res.description]
    want = _rows(res.fetchall())
    assert cols == df.columns
    assert len(got) == len(want)
    assert got == want
