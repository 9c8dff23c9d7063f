"""Identity clusters against a brute-force union-find, change history on
hand-made rows, and held-out accuracy of the category classifier."""

import datetime as dt
import re

from pyspark.sql import functions as F

from refinery.operators.classify import train_naive_bayes
from refinery.operators.history import change_history
from refinery.operators.identity import cluster_sizes, connected_components
from refinery.plans import jobs
from refinery.plans import rules as R


def _union_find(pairs, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for node, token in pairs:
        if token in owner:
            a, b = find(node), find(owner[token])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[token] = node
    return {n: find(n) for n in nodes}


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    edges = spark.createDataFrame(
        [("g", "t1"), ("f", "t1"), ("f", "t2"), ("e", "t2"), ("e", "t3"), ("d", "t3"), ("c", "t4"), ("b", None)],
        "node string, token string",
    )
    out = {r.node: (r.label, r.cluster_size) for r in cluster_sizes(connected_components(nodes, edges)).collect()}
    assert out == {"a": ("a", 1), "b": ("b", 1), "c": ("c", 1), "d": ("d", 4), "e": ("d", 4), "f": ("d", 4), "g": ("d", 4)}


def test_clusters_match_union_find(spark, sf01):
    silver = jobs.silver_customers_frame(spark, sf01).filter(F.col("customer_id").isNotNull())
    rows = silver.select("customer_id", "email", "phone").collect()
    pairs = []
    for r in rows:
        if r.email is not None:
            pairs.append((r.customer_id, "e:" + r.email.lower()))
        digits = re.sub("[^0-9]", "", r.phone or "")
        if len(digits) >= 7:
            pairs.append((r.customer_id, "p:" + digits))
    want = _union_find(pairs, [r.customer_id for r in rows])
    got = {r.customer_id: r.cluster_id for r in jobs.identity_clusters(silver).collect()}
    assert got == want


def test_change_history(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [
        ("c1", t[0], "Ann", "x"), ("c1", t[1], "Ann", "x"), ("c1", t[2], "Ann", None),
        ("c1", t[3], "Ann", None), ("c1", t[4], "Anne", None), ("c2", t[1], "Bo", "y"),
    ]
    df = spark.createDataFrame(rows, "id string, ts timestamp, name string, city string")
    out = [tuple(r) for r in change_history(df, "id", "ts", ["name", "city"]).orderBy("id", "valid_from").collect()]
    assert out == [
        ("c1", "Ann", "x", t[0], t[2], False),
        ("c1", "Ann", None, t[2], t[4], False),
        ("c1", "Anne", None, t[4], None, True),
        ("c2", "Bo", "y", t[1], None, True),
    ]


def test_classifier_held_out_accuracy(spark, sf01):
    enriched = jobs.enriched_frame(spark, sf01)
    labelled = enriched.filter(F.col("category").isin(list(R.KNOWN_CATEGORIES)) & F.col("product_name").isNotNull())
    held = (F.abs(F.xxhash64("order_id")) % 5) == 0
    model = train_naive_bayes(labelled.filter(~held), "product_name", "category", R.KNOWN_CATEGORIES)
    scored = model.predict(labelled.filter(held).select("order_id", "product_name", "category"), "product_name", "p")
    acc = scored.agg(F.avg((F.col("p") == F.col("category")).cast("double"))).first()[0]
    assert acc >= 0.9


def test_predictions_cover_unknown_categories(spark, sf001):
    pred = jobs.category_from_product_name(spark, sf001)
    enriched = jobs.enriched_frame(spark, sf001)
    unknown = enriched.filter(
        F.col("product_name").isNotNull() & (F.col("category").isNull() | ~F.col("category").isin(list(R.KNOWN_CATEGORIES)))
    )
    assert pred.count() == unknown.count()
    assert pred.filter(~F.col("predicted_category").isin(list(R.KNOWN_CATEGORIES))).count() == 0


def _history_bruteforce(rows, attrs):
    """Versions by walking each key's rows in time order (Python reference)."""
    by_key = {}
    for r in rows:
        if r["id"] is None:
            continue
        by_key.setdefault(r["id"], {}).setdefault(r["ts"], []).append(tuple(r[a] for a in attrs))
    out = []
    for k, times in by_key.items():
        versions = []
        for t in sorted(times):
            new = [v for v in times[t] if not versions or v != versions[-1][1]]
            if new:
                versions.append((t, max(new, key=lambda v: tuple((x is not None, x) for x in v))))
        for i, (t, vals) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, *vals, t, nxt, nxt is None))
    return sorted(out, key=repr)


def test_change_history_across_buckets_matches_bruteforce(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(400):
        rows.append({
            "id": rng.choice(["hot", "hot", "hot", "a", "b", None]),
            "ts": dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.choice([1, 7]) * rng.randrange(0, 100)),
            "name": rng.choice(["x", "y"]),
            "city": rng.choice(["p", None]),
        })
    df = spark.createDataFrame(rows, "id string, ts timestamp, name string, city string")
    got = sorted((tuple(r) for r in change_history(df, "id", "ts", ["name", "city"]).collect()), key=repr)
    assert got == _history_bruteforce(rows, ["name", "city"])
    by_day = sorted((tuple(r) for r in change_history(df, "id", "ts", ["name", "city"], bucket="day").collect()), key=repr)
    assert by_day == got
