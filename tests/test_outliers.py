"""Price outliers against medians taken from all rows."""

from collections import Counter, defaultdict
from decimal import Decimal
from statistics import median

import pytest

from refinery.operators.outliers import group_outliers
from refinery.plans import jobs
from refinery.plans import retail as RT


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_price_outliers(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = jobs.shop_orders(spark, data_dir).select("order_id", "product_id", "extract_file", RT.unit_price_value("unit_price")).collect()
    prices = defaultdict(list)
    for _, product, _, price in rows:
        if product is not None and price is not None:
            prices[product].append(price)
    middle = {p: median(v) for p, v in prices.items()}
    spread = {p: median(abs(x - middle[p]) for x in v) for p, v in prices.items()}
    want = Counter()
    for order, product, file, price in rows:
        if product is not None and price is not None:
            usual = middle[product]
            if abs(price - usual) > 5 * max(spread[product], abs(usual) * Decimal("0.05")):
                want[order, product, file, price, usual] += 1
    assert Counter(map(tuple, jobs.price_outliers(spark, data_dir).collect())) == want


def test_shifted_decimals_are_found_and_clean_prices_left_alone(spark):
    """Made-up prices: two products, one with a shifted decimal, one with one price."""
    rows = [("a", f"{19 + k % 3}.99") for k in range(40)] + [("a", "1999.00"), ("a", "1.99"), ("a", None), (None, "5.00")] + [("b", "3.00")] * 9
    df = spark.createDataFrame(rows, "p string, v string").selectExpr("p", "cast(v AS decimal(10,2)) v")
    assert {str(r.v) for r in group_outliers(df, "p", "v").collect()} == {"1999.00", "1.99"}
