"""Jobs about who buys, each against a plain walk over the rows."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from refinery.operators import baskets
from refinery.operators.asof import version_as_of
from refinery.operators.ranking import even_groups, global_rank
from refinery.plans import customer_jobs, jobs
from refinery.plans import retail as RT


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_with_customer_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = customer_jobs.sales_with_customer_history(spark, data_dir).collect()
    versions = defaultdict(list)
    for v in jobs.dim_customer_history(spark, data_dir).collect():
        versions[v.customer_id].append(v)
    for held in versions.values():
        held.sort(key=lambda v: v.valid_from)
        state = [(v.customer_name, v.email, v.city, v.state, v.loyalty_points, v.status) for v in held]
        assert all(a != b for a, b in zip(state, state[1:]))
    want = Counter()
    columns = ("order_id", "order_date", "customer_id", "product_id", "category", "total_amount")
    for o in jobs.silver_orders_frame(spark, data_dir).select(*columns).collect():
        held, known = versions.get(o.customer_id), (None,) * 7
        if held and o.order_date is not None:
            end = dt.datetime.combine(o.order_date + dt.timedelta(days=1), dt.time())
            before = [v for v in held if v.valid_from < end]
            v = before[-1] if before else held[0]
            known = (v.customer_name, v.city, v.state, v.loyalty_points, v.status, v.valid_from, bool(before))
        want[(*o, *known)] += 1
    assert Counter(map(tuple, got)) == want and any(r.known_then for r in got)


def test_frequent_key_spreads_over_moments(spark):
    """A third of a million moments of one key enter the stream once per distinct moment."""
    moments = spark.range(300_000).select(F.lit("hot").alias("k"), F.timestamp_seconds((F.col("id") % 50) * 86_400 * 20).alias("at"))
    versions = spark.createDataFrame([("hot", dt.datetime(1971, 1, 1), "a"), ("hot", dt.datetime(1972, 1, 1), "b")], "k string, since timestamp, v string")
    got = version_as_of(moments, versions, "k", "at", "since", ["v"]).collect()
    assert len(got) == 50
    for r in got:
        assert (r.v, r.known_then) == ("b" if r["at"] > dt.datetime(1972, 1, 1) else "a", r["at"] > dt.datetime(1971, 1, 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_lifetime_value(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = customer_jobs.customer_lifetime_value(spark, data_dir).collect()
    bought = defaultdict(list)
    for o in jobs.silver_orders_frame(spark, data_dir).collect():
        bought[o.customer_id].append(o)
    registered = {c.customer_id: c.registration_date for c in jobs.silver_customers_frame(spark, data_dir).collect() if c.customer_id is not None}
    assert {r.customer_id for r in got} == set(registered) and len(got) == len(registered)
    for r in got:
        own = bought.get(r.customer_id, [])
        last = max((o.order_date for o in own if o.order_date), default=None)
        start = registered[r.customer_id]
        assert (r.registration_date, r.last_order_date, r.orders) == (start, last, sum(o.order_id is not None for o in own))
        assert r.tenure_days == ((last - start).days if last and start else None)
        assert r.revenue == pytest.approx(sum(o.total_amount or 0 for o in own))
    got.sort(key=lambda r: (-r.revenue, r.customer_id))
    size, larger = divmod(len(got), 10)
    assert [r.decile for r in got] == [g + 1 for g in range(10) for _ in range(size + (g < larger))]


@pytest.mark.parametrize("n", [0, 1, 7, 10, 23])
def test_even_groups_of_few_rows(spark, n):
    ranked = global_rank(spark.range(n).select((F.lit(100) - F.col("id")).alias("v")), ["v"], partitions=3)
    got = [r.g for r in ranked.select("rank", even_groups(F.col("rank"), n, 10).alias("g")).orderBy("rank").collect()]
    assert got == [g + 1 for g in range(10) for _ in range(n // 10 + (g < n % 10))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_golden_records(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.cluster_id: r for r in customer_jobs.customer_golden_records(spark, data_dir).collect()}
    cluster = {r.customer_id: r.cluster_id for r in jobs.customer_identity_clusters(spark, data_dir).collect()}
    accounts = defaultdict(list)
    for c in jobs.silver_customers_frame(spark, data_dir).collect():
        if c.customer_id is not None:
            accounts[cluster[c.customer_id]].append(c)
    assert set(got) == set(accounts)
    for key, held in accounts.items():
        held.sort(key=lambda c: (-c.received_at.timestamp(), c.customer_id))
        first = lambda name, unknown=("", None): next((c[name] for c in held if c[name] not in unknown), None)
        place = next(((c.city or None, c.state or None) for c in held if c.city or c.state), (None, None))
        points = [c.loyalty_points for c in held if c.loyalty_points is not None]
        want = (
            key, len(held), first("customer_name"), first("email"), first("phone"), first("gender", ("", None, "U")) or "U", first("date_of_birth"),
            *place, sum(points) if points else None, held[0].status, min((c.registration_date for c in held if c.registration_date), default=None),
        )
        assert tuple(got[key]) == want


def pairs_of(rows, percent=1):
    held = defaultdict(set)
    for basket, item in rows:
        if basket is not None and item is not None:
            held[basket].add(item)
    single, both = Counter(i for b in held.values() for i in b), Counter(p for b in held.values() for p in combinations(sorted(b), 2))
    return {(a, b, n, single[a], single[b], len(held)) for (a, b), n in both.items() if 100 * n >= percent * len(held)}


@pytest.mark.parametrize("block", [2, 256])
def test_frequent_pairs_with_one_giant_basket(spark, monkeypatch, block):
    monkeypatch.setattr(baskets, "BLOCK", block)
    random.seed(1)
    rows = [("all", f"p{k}") for k in range(60)] + [(f"b{random.randrange(150)}", f"p{int(random.expovariate(0.1))}") for _ in range(900)]
    rows += [(None, "p1"), ("b1", None), *rows[:50]]
    got = baskets.frequent_pairs(spark.createDataFrame(rows, "c string, p string"), "c", "p", 3)
    assert {tuple(r) for r in got.collect()} == pairs_of(rows, 3)


def test_products_bought_together(spark, odd):
    rows = jobs.shop_orders(spark, odd).where(RT.quantity_value("quantity") >= 0).select("customer_id", "product_id").collect()
    got = customer_jobs.products_bought_together(spark, odd).collect()
    want = {(a, b): (n, na, nb, total) for a, b, n, na, nb, total in pairs_of(rows)}
    assert {(r.product_a, r.product_b) for r in got} == set(want)
    for r in got:
        n, na, nb, total = want[r.product_a, r.product_b]
        assert (r.customers, r.support, r.confidence_a_to_b, r.confidence_b_to_a) == (n, n / total, n / na, n / nb)
        assert r.lift == pytest.approx(n * total / (na * nb))


def offers_of(rows, top=5, least=3):
    """Every absent item compared with every item of the basket."""
    held, single, both = defaultdict(set), Counter(), Counter()
    for basket, item in rows:
        if basket is not None and item is not None:
            held[basket].add(item)
    for items in held.values():
        single.update(items)
        both.update(combinations(sorted(items), 2))
    alike = defaultdict(dict)
    for (a, b), n in both.items():
        if n >= least:
            alike[a][b] = alike[b][a] = n / (single[a] + single[b] - n)
    out = set()
    for basket, items in held.items():
        best = {}
        for i in sorted(items):
            for other, s in alike[i].items():
                if other not in items and s > best.get(other, (0,))[0]:
                    best[other] = (s, i)
        for rank, (other, (s, i)) in enumerate(sorted(best.items(), key=lambda x: (-x[1][0], x[0]))[:top], 1):
            out.add((basket, rank, other, i, s))
    return out


@pytest.mark.parametrize("block, share", [(2, 7), (256, 100_000)])
def test_next_items_with_giant_baskets(spark, monkeypatch, block, share):
    monkeypatch.setattr(baskets, "BLOCK", block)
    monkeypatch.setattr(baskets, "SHARE", share)
    random.seed(2)
    rows = [(f"all{j}", f"p{k}") for j in range(4) for k in range(j, 45)]
    rows += [(f"b{random.randrange(120)}", f"p{int(random.expovariate(0.08))}") for _ in range(500)]
    rows += [(None, "p1"), ("b1", None), *rows[:50]]
    got = baskets.next_items(spark.createDataFrame(rows, "c string, p string"), "c", "p").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == offers_of(rows)


def test_candidates_of_small_baskets_never_move(spark, capsys):
    rows = [(f"b{j}", f"p{k}") for j in range(4) for k in range(j, 9)]
    baskets.next_items(spark.createDataFrame(rows, "c string, p string"), "c", "p").explain()
    after_lists, found, _ = capsys.readouterr().out.partition("Generate inline")
    assert found and "Exchange" not in after_lists


def test_next_items_of_no_baskets(spark):
    assert baskets.next_items(spark.createDataFrame([], "c string, p string"), "c", "p").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_next_product_offers(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = jobs.shop_orders(spark, data_dir).where(RT.quantity_value("quantity") >= 0).select("customer_id", "product_id").collect()
    got = customer_jobs.next_product_offers(spark, data_dir).collect()
    assert {tuple(r) for r in got} == offers_of(rows) and len(got) == len(set(got))


def test_rows_take_versions_from_lists_and_from_long_histories_alike(spark, monkeypatch):
    from refinery.operators import asof

    monkeypatch.setattr(asof, "FEW", 2)
    day = lambda d: dt.datetime(2024, 1, d)
    versions = spark.createDataFrame(
        [("few", day(5), "f5"), ("few", day(9), "f9"), *(("long", day(d), f"l{d}") for d in (3, 6, 8)), ("hot", day(2), "h2")],
        "k string, since timestamp, v string",
    )
    moments = [("few", 4), ("few", 5), ("few", 6), ("few", 20), ("long", 2), ("long", 7), ("long", 7), ("hot", 3), ("none", 3), (None, 3), ("few", None), ("long", None)]
    rows = spark.createDataFrame([(i, k, d and day(d)) for i, (k, d) in enumerate(moments)], "id int, k string, at timestamp")
    got = asof.with_version_as_of(rows, versions, "k", "at", "since", ["v"], hot_keys=["hot"]).orderBy("id").collect()
    found = [("f5", False), ("f5", False), ("f5", True), ("f9", True), ("l3", False), ("l6", True), ("l6", True), ("h2", True)]
    assert [(r.v, r.known_then) for r in got] == found + [(None, None)] * 4
