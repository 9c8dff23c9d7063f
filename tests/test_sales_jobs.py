"""Published sales figures, each against a plain walk over the rows."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from refinery.operators.summaries import daily_summaries, distinct_by_period
from refinery.plans import jobs, sales_jobs
from refinery.plans import retail as RT
from refinery.plans import rules as R
from refinery.sources.releases import ReleasedTables
from refinery.sources.tables import TableStore

DATA = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def periods_of(day):
    quarter = 3 * ((day.month - 1) // 3) + 1
    for name, start, months in (("month", day.month, 1), ("quarter", quarter, 3), ("year", 1, 12)):
        after = start + months
        yield name, dt.date(day.year, start, 1), dt.date(day.year + after // 13, (after - 1) % 12 + 1, 1) - dt.timedelta(days=1)


@DATA
def test_active_customers_by_period(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    buyers, by_day = defaultdict(set), defaultdict(set)
    raw = jobs.shop_orders(spark, data_dir).where(RT.quantity_value("quantity") >= 0)
    for r in raw.select("customer_id", RT.order_date_value("order_date").alias("day")).collect():
        if r.customer_id is not None and r.day is not None:
            by_day[r.day].add(r.customer_id)
            for period in periods_of(r.day):
                buyers[period].add(r.customer_id)
    for day in by_day:
        days = [day - dt.timedelta(days=n) for n in range(30)]
        buyers["30 days", days[-1], day] = set().union(*(by_day.get(d, ()) for d in days))
    got = {(r.period, r.first_day, r.last_day): r.customers for r in sales_jobs.active_customers_by_period(spark, data_dir).collect()}
    assert set(got) == set(buyers)
    for period, held in buyers.items():
        assert abs(got[period] - len(held)) <= 0.05 * len(held)


def test_large_periods_stay_within_the_error(spark):
    """Days share most of their 30,000 values, so sums of daily counts would be far off."""
    rows = spark.range(400_000).select(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 40).cast("int")).alias("d"), (F.hash("id") % 30_000).cast("string").alias("v"))
    exact = rows.where("d < '2024-02-01'").select("v").distinct().count()
    got = distinct_by_period(daily_summaries(rows, "d", "v"), "n").where("period = 'month' AND first_day = '2024-01-01'").first()
    assert abs(got.n - exact) <= 0.05 * exact


@DATA
def test_sales_cube(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    state = {c.customer_id: c.state for c in jobs.silver_customers_frame(spark, data_dir).collect() if c.customer_id is not None}
    want = defaultdict(lambda: [[], 0, 0, set()])
    for o in jobs.silver_orders_frame(spark, data_dir).collect():
        values = dict(zip(sales_jobs.CUBE_DIMENSIONS, (o.order_date and o.order_date.replace(day=1), o.category, state.get(o.customer_id), o.store_location)))
        for size in range(5):
            for chosen in combinations(values, size):
                cell = want[",".join(chosen), *(values[d] if d in chosen else None for d in values)]
                cell[0] += [o.total_amount] if o.total_amount is not None else []
                cell[1] += int(o.quantity)
                cell[2] += o.order_id is not None
                cell[3] |= {o.customer_id} - {None}
    got = sales_jobs.sales_cube(spark, data_dir).collect()
    assert len(got) == len(want) and {tuple(r)[:5] for r in got} == set(want)
    for r in got:
        amounts, units, orders, customers = want[tuple(r)[:5]]
        assert r.revenue == (pytest.approx(sum(amounts)) if amounts else None)
        assert (r.units, r.orders, r.customers) == (units, orders, len(customers))


def restated_by_walk(rows):
    """Every report month's totals from scratch, out of all deliveries up to its end."""
    rows = [r for r in rows if r.order_id is not None]
    months, totals = sorted({r.received_at.date().replace(day=1) for r in rows}), {}
    for i, month in enumerate(months):
        newest = {}
        for r in rows:
            if r.received_at.date().replace(day=1) <= month:
                rank = (-r.received_at.timestamp(), *((r[c] is None, (r[c] or "").encode()) for c in R.ORDER_FIELDS))
                if r.order_id not in newest or rank < newest[r.order_id][0]:
                    newest[r.order_id] = rank, r
        for _, r in newest.values():
            if r.q is not None and r.q >= 0 and r.day is not None:
                n, revenue = totals.get((r.day.replace(day=1), month), (0, 0.0))
                totals[r.day.replace(day=1), month] = n + 1, revenue + (r.total or 0)
    earlier = dict(zip(months[1:], months))
    return {(o, m): (n, v, v - totals.get((o, earlier.get(m)), (0, 0.0))[1]) for (o, m), (n, v) in totals.items()}


def with_values(raw):
    quantity = RT.quantity_value("quantity")
    total = RT.line_total(quantity, RT.unit_price_value("unit_price"), RT.discount_value("discount"))
    return raw.select(*R.ORDER_FIELDS, "received_at", quantity.alias("q"), RT.order_date_value("order_date").alias("day"), total.alias("total")).collect()


def check_restated(got, want):
    assert len(got) == len(want)
    for r in got:
        assert (r.orders, r.revenue, r.change) == pytest.approx(want[r.order_month, r.report_month], rel=1e-9, abs=1e-6)


@DATA
def test_revenue_restatements(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    check_restated(sales_jobs.revenue_restatements(spark, data_dir).collect(), restated_by_walk(with_values(jobs.shop_orders(spark, data_dir))))


def test_orders_that_change_month_vanish_and_return(spark):
    versions = [  # made-up deliveries: order, day, quantity, price, received
        ("a", "2024-01-05", "1", "10", dt.datetime(2024, 1, 6)), ("a", "2024-02-05", "1", "10", dt.datetime(2024, 3, 1)),
        ("a", "2024-01-05", "3", "10", dt.datetime(2024, 5, 1)), ("b", "2024-01-07", "2", "0.1", dt.datetime(2024, 1, 8)),
        ("b", "2024-01-07", "x", "0.1", dt.datetime(2024, 2, 8)), ("c", None, "1", "1", dt.datetime(2024, 4, 1)), (None, "2024-01-05", "1", "1", dt.datetime(2024, 6, 1)),
    ]
    rows = [tuple({"order_id": o, "order_date": d, "quantity": q, "unit_price": p}.get(c) for c in R.ORDER_FIELDS) + (at,) for o, d, q, p, at in versions]
    raw = spark.createDataFrame(rows * 2, ", ".join(f"{c} string" for c in R.ORDER_FIELDS) + ", received_at timestamp")
    got = sales_jobs.restated_revenue(raw, [dt.date(2024, m, 1) for m in range(1, 6)]).collect()
    check_restated(got, restated_by_walk(with_values(raw)))
    assert {(r.order_month.month, r.report_month.month): (r.orders, r.change) for r in got} == {
        (1, 1): (2, 10.2), (1, 2): (1, -0.2), (2, 3): (1, 10.0), (2, 4): (1, 0.0), (1, 5): (1, 30.0)}


@pytest.mark.parametrize("job", [sales_jobs.active_customers_by_period, sales_jobs.sales_cube, sales_jobs.revenue_restatements])
def test_no_orders(spark, sf001, tmp_path, job):
    for name in ("shop_orders", "shop_customers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


@DATA
def test_gold_release_checked(spark, data_root, folder):
    data_dir, store = f"{data_root}/{folder}", TableStore.fresh(spark)
    report = {r.table_name: r for r in sales_jobs.gold_release_checked(spark, data_dir, store).collect()}
    assert tuple(report) == sales_jobs.RELEASED and all(r.released and r.violations == 0 for r in report.values())
    tables = ReleasedTables(store, sales_jobs.RELEASED)
    assert {name: tables.read(name).count() for name in report} == {name: r.rows for name, r in report.items()}
    assert sorted(map(repr, tables.read("silver_orders").collect())) == sorted(map(repr, jobs.silver_orders_frame(spark, data_dir).collect()))


def test_faulty_or_stopped_release_keeps_the_old_tables(spark, sf001):
    store = TableStore.fresh(spark)
    tables = ReleasedTables(store, sales_jobs.RELEASED)
    orders, customers = jobs.silver_orders_frame(spark, sf001), jobs.silver_customers_frame(spark, sf001)
    sales_jobs.release_checked(orders.limit(100), customers, tables)
    before = {name: sorted(map(repr, tables.read(name).collect())) for name in sales_jobs.RELEASED}
    assert len(before["silver_orders"]) == 100

    def unchanged(seen):
        return all(sorted(map(repr, seen.read(name).collect())) == rows for name, rows in before.items())

    doubled = sales_jobs.release_checked(orders.union(orders.limit(5)), customers, tables).collect()
    assert [r.released for r in doubled] == [False] * 4 and doubled[0].violations > 0 and unchanged(tables)
    broken = customers.withColumn("state", F.when(F.rand() >= 0, F.raise_error(F.lit("disk lost"))).cast("string"))
    with pytest.raises(Exception, match="disk lost"):
        sales_jobs.release_checked(orders, broken, tables)
    assert unchanged(tables)

    # A catalog that forgot its tables finds them again under the same folder.
    later = ReleasedTables(TableStore(spark, store.root, prefix=f"{store.prefix}_later"), sales_jobs.RELEASED)
    assert unchanged(later)
    assert sales_jobs.release_checked(orders, customers, later).first().released
    assert later.read("silver_orders").count() == orders.count()


def test_cube_counts_values_with_few_and_many_combinations_alike(spark, monkeypatch):
    from itertools import product

    from refinery.operators import cube

    monkeypatch.setattr(cube, "FEW", 3)
    rows = [(i % 2, None if i % 5 == 0 else i % 3, None if i % 11 == 0 else i % 7 if i % 4 else 0, i) for i in range(60)]
    df = spark.createDataFrame(rows, "a int, b int, who int, n long")
    got = {(r.grouped_by, r.a, r.b): (r.n, r.people) for r in cube.cube_with_distinct(df, ["a", "b"], ["n"], "who", "people").collect()}
    want = {}
    for (a, b, who, n), by_a, by_b in ((r, *s) for r, s in product(rows, product((True, False), repeat=2))):
        name = ",".join(c for c, used in (("a", by_a), ("b", by_b)) if used)
        total = want.setdefault((name, a if by_a else None, b if by_b else None), [0, set()])
        total[0] += n
        total[1] |= {who} - {None}
    assert got == {k: (n, len(people)) for k, (n, people) in want.items()}


def test_reconciliation_spreads_frequent_customers(spark, data_root, monkeypatch):
    from refinery.plans import jobs
    from refinery.plans import retail as RT

    seen, enriched = [], RT.sales_enriched
    monkeypatch.setattr(RT, "sales_enriched", lambda *a, **b: seen.append(b.get("hot_keys")) or enriched(*a, **b))
    row = jobs.revenue_reconciliation(spark, f"{data_root}/sf0.001").first()
    assert "C000000001" in seen[0]
    assert abs(row.gold_revenue - row.silver_revenue) <= 1e-9 * row.silver_revenue
