"""Queries without a SQL statement, checked against pandas recomputations
over the rows Spark produced one layer earlier."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from refinery.plans import jobs
from refinery.plans import retail as RT
from refinery.plans import rules as R


@pytest.fixture(scope="module")
def enriched_pd(spark, odd):
    return jobs.sales_enriched(spark, odd).toPandas()


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    return v


def test_gold_summary_bruteforce(spark, odd, enriched_pd):
    gold = RT.sales_summary(jobs.sales_enriched(spark, odd)).toPandas()
    df = enriched_pd.copy()
    df["q"] = pd.to_numeric(df["quantity"].str.strip(), errors="coerce")
    want = {}
    for _, r in df.iterrows():
        k = tuple(_key(r[c]) for c in R.SUMMARY_KEYS)
        want.setdefault(k, []).append(r)
    assert len(gold) == len(want)
    for _, g in gold.iterrows():
        k = tuple(_key(g[c]) for c in R.SUMMARY_KEYS)
        rows = pd.DataFrame(want[k])
        tot = rows["total_amount"].dropna()
        assert g["Total_orders"] == rows["order_id"].dropna().nunique()
        if len(tot):
            assert g["Total_revenue"] == pytest.approx(tot.sum(), rel=1e-9, abs=1e-9)
            assert g["Avg_revenue"] == pytest.approx(tot.mean(), rel=1e-9, abs=1e-9)
        else:
            assert _key(g["Total_revenue"]) is None
        assert g["Total_quantity"] == pytest.approx(rows["q"].sum())
        prices = rows["unit_price"].dropna()
        assert _key(g["Min_price"]) == (min(prices) if len(prices) else None)


def test_customer_summary_bruteforce(spark, odd, enriched_pd):
    got = jobs.customer_revenue_summary(spark, odd).toPandas()
    df = enriched_pd
    assert len(got) == df["customer_id"].nunique(dropna=False)
    for _, g in got.iterrows():
        rows = df[df["customer_id"].isna()] if g["customer_id"] is None else df[df["customer_id"] == g["customer_id"]]
        assert g["orders"] == rows["order_id"].dropna().nunique()
        dates = rows["order_date"].dropna()
        assert _key(g["first_order_date"]) == (min(dates) if len(dates) else None)
        names = rows["customer_name"].dropna().unique()
        assert len(names) <= 1 and _key(g["customer_name"]) == (names[0] if len(names) else None)


def test_monthly_active_bruteforce(spark, odd, enriched_pd):
    got = {(r.Year, r.Month): r.customers for r in jobs.monthly_active_customers(spark, odd).collect()}
    df = enriched_pd.dropna(subset=["Year"])
    want = df.groupby(["Year", "Month"])["customer_id"].nunique().to_dict()
    assert got == {(int(y), int(m)): n for (y, m), n in want.items()}


def test_latest_rows_law(spark, odd):
    out = jobs.latest_customer_rows(spark, odd)
    trimmed = jobs.trim_customer_fields(spark, odd)
    assert out.exceptAll(trimmed).count() == 0
    top = trimmed.groupBy("customer_id").agg(F.max("received_at").alias("top"))
    j = out.join(top, out.customer_id.eqNullSafe(top.customer_id))
    assert j.filter(F.col("received_at") != F.col("top")).count() == 0
    assert out.count() == top.count()
