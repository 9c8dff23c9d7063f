"""Retention cohorts against a plain recount, and sales per identity cluster
against the totals they must add up to."""

from collections import defaultdict

import pytest

from refinery.plans import jobs
from refinery.plans import retail as RT


def test_retention_cohorts(spark, odd):
    rows = jobs.shop_orders(spark, odd).select(
        "customer_id", RT.order_date_value("order_date").alias("day"), RT.quantity_value("quantity").alias("n")
    ).collect()
    months = defaultdict(set)
    for r in rows:
        if r.customer_id is not None and r.day is not None and r.n is not None and r.n >= 0:
            months[r.customer_id].add(r.day.year * 12 + r.day.month - 1)
    want, sizes = defaultdict(int), defaultdict(int)
    for active in months.values():
        sizes[min(active)] += 1
        for m in active:
            want[min(active), m - min(active)] += 1
    got = jobs.customer_retention_cohorts(spark, odd).collect()
    assert len(got) == len(want)
    for r in got:
        cohort = r.cohort_month.year * 12 + r.cohort_month.month - 1
        assert r.customers == want[cohort, r.months_since] and r.cohort_size == sizes[cohort]
        assert r.retention == pytest.approx(r.customers / r.cohort_size)


def test_identity_cluster_sales(spark, odd):
    got = {r.cluster_id: r for r in jobs.orders_by_identity_cluster(spark, odd).collect()}
    total = jobs.revenue_kpis_overall(spark, odd).first()
    assert sum(r.orders for r in got.values()) == total.orders
    assert sum(r.revenue or 0 for r in got.values()) == pytest.approx(total.revenue)
    cluster = {r.customer_id: r for r in jobs.customer_identity_clusters(spark, odd).collect()}
    revenue = defaultdict(float)
    for r in jobs.customer_revenue_summary(spark, odd).collect():
        revenue[cluster[r.customer_id].cluster_id if r.customer_id in cluster else None] += r.revenue or 0
    assert {k: pytest.approx(v) for k, v in revenue.items()} == {k: r.revenue or 0 for k, r in got.items()}
    assert got[None].customers is None
    assert all(r.customers == cluster[k].cluster_size for k, r in got.items() if k is not None)
