"""Differing versions of one order, against a walk over all records."""

from collections import defaultdict

import pytest

from refinery.plans import jobs
from refinery.plans import retail as RT
from refinery.plans import rules as R


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_order_version_conflicts(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    quantity = RT.quantity_value("quantity")
    total = RT.line_total(quantity, RT.unit_price_value("unit_price"), RT.discount_value("discount"))
    held = defaultdict(dict)
    for r in jobs.shop_orders(spark, data_dir).select(*R.ORDER_FIELDS, quantity.alias("q"), total.alias("t")).collect():
        held[r.order_id][tuple(r)[: len(R.ORDER_FIELDS)]] = (r.q is not None and r.q >= 0, r.t)
    want = set()
    for order, versions in held.items():
        totals = [t for ok, t in versions.values() if ok and t is not None]
        if len(versions) > 1:
            want.add((order, len(versions), sum(not ok for ok, _ in versions.values()), min(totals, default=None), max(totals, default=None)))
    got = jobs.order_version_conflicts(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    between = {r.order_id: r for r in got if r.min_total is not None}
    for o in jobs.silver_orders_frame(spark, data_dir).select("order_id", "total_amount").collect():
        if o.order_id in between and o.total_amount is not None:
            assert between[o.order_id].min_total <= o.total_amount <= between[o.order_id].max_total
