"""Purchase habits against a plain walk, and the tables that they are read from."""

from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from refinery.plans import customer_jobs, jobs
from refinery.sources.tables import TableStore


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_purchase_habits(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.customer_id: r for r in customer_jobs.customer_purchase_habits(spark, data_dir).collect()}
    names = {c.customer_id: c.customer_name for c in jobs.silver_customers_frame(spark, data_dir).collect()}
    bought = defaultdict(list)
    for o in jobs.silver_orders_frame(spark, data_dir).collect():
        if o.customer_id is not None and o.customer_id in names:
            bought[o.customer_id].append(o)
    assert set(got) == set(bought)
    for customer, orders in bought.items():
        usual = lambda c: min(((-n, v) for v, n in Counter(o[c] for o in orders).items() if v is not None), default=(0, None))[1]
        days = sorted({o.order_date for o in orders} - {None})
        gaps = [(b - a).days for a, b in zip(days, days[1:])]
        assert tuple(got[customer]) == (
            customer, names[customer], len(orders), usual("category"), usual("product_id"), usual("store_location"), len(days), median(gaps) if gaps else None,
        )


def test_arranged_tables_stay_in_place(spark, monkeypatch):
    store = TableStore.fresh(spark)
    key = F.when(F.col("id") % 3 == 0, "walk-in").otherwise(F.concat(F.lit("c"), F.col("id") % 500))
    orders = spark.range(30_000).repartition(5).select(key.alias("customer_id"), "id")
    stored = store.replace_arranged(orders, "silver", "o", "customer_id", ["walk-in"])
    customers = store.replace_arranged(orders.select("customer_id").distinct(), "silver", "c", "customer_id")
    joined = stored.hint("merge").join(customers, "customer_id").groupBy("customer_id").count()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in joined.collect()} == {tuple(r) for r in orders.groupBy("customer_id").count().collect()}
    frequent = store.read_unarranged("silver", "o").where("customer_id = 'walk-in'")
    files = frequent.groupBy(F.input_file_name()).count().collect()
    assert len(files) == 8 and max(r["count"] for r in files) < 2_000
    assert len(stored.inputFiles()) <= 8 + 8
