"""Deduplication operators: whole surviving rows, NULL keys, repeats, partitioning."""

from pyspark.sql import functions as F

from refinery.operators.dedup import dedup_by_key, keep_latest, label_survivors

ROWS = [
    ("k1", "a", 1), ("k1", "b", 2), ("k1", "a", 1), ("k2", None, 3), ("k2", "z", None),
    (None, "n1", 1), (None, "n2", 2), (None, "n1", 1), ("k3", "only", 9),
]


def _df(spark, parts=1):
    return spark.createDataFrame(ROWS, "k string, v string, t int").repartition(parts)


def test_dedup_keeps_one_whole_row_per_key(spark):
    out = dedup_by_key(_df(spark), ["k"]).collect()
    assert len(out) == 4
    inputs = set(ROWS)
    assert all(tuple(r) in inputs for r in out)
    assert sum(1 for r in out if r.k is None) == 1


def test_dedup_is_independent_of_partitioning(spark):
    a = sorted(map(tuple, dedup_by_key(_df(spark, 1), ["k"]).collect()), key=repr)
    b = sorted(map(tuple, dedup_by_key(_df(spark, 7), ["k"]).collect()), key=repr)
    assert a == b


def test_dedup_counts_group_rows(spark):
    out = {r.k: r.n for r in dedup_by_key(_df(spark), ["k"], count_as="n").collect()}
    assert out == {"k1": 3, "k2": 2, None: 3, "k3": 1}


def test_keep_latest_takes_greatest_time(spark):
    out = {r.k: (r.v, r.t) for r in keep_latest(_df(spark, 3), ["k"], ["t"]).collect()}
    assert out["k1"] == ("b", 2) and out["k2"] == (None, 3) and out[None] == ("n2", 2)


def test_label_survivors_flags_exactly_the_kept_row(spark):
    df = _df(spark, 4)
    lab = label_survivors(df, ["k"])
    assert lab.count() == df.count()
    kept = lab.filter("is_kept").drop("is_kept")
    assert kept.count() == 4
    assert kept.exceptAll(dedup_by_key(df, ["k"])).count() == 0
    assert lab.drop("is_kept").exceptAll(df).count() == 0 and df.exceptAll(lab.drop("is_kept")).count() == 0


def test_label_survivors_latest(spark):
    df = _df(spark, 2)
    lab = label_survivors(df, ["k"], ["t"], largest=True)
    kept = lab.filter(F.col("is_kept")).drop("is_kept")
    assert kept.exceptAll(keep_latest(df, ["k"], ["t"])).count() == 0
    assert lab.groupBy("k").agg(F.sum(F.col("is_kept").cast("int")).alias("n")).filter("n != 1").count() == 0


def test_hot_key_split_join_equals_plain_join(spark):
    from refinery.operators.model import enrich_left, find_hot_keys

    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 else ("c%d" % (i % 5) if i % 7 else None)) for i in range(300)], "id int, k string"
    )
    dim = spark.createDataFrame([("hot", "H"), ("c1", "one"), ("c2", "two")], "k string, name string")
    hot = find_hot_keys(fact, "k", 0.2)
    assert hot == ["hot"]
    plain = enrich_left(fact, dim, "k", ["name"], matched_as="m")
    split = enrich_left(fact, dim, "k", ["name"], matched_as="m", split_null_keys=True, hot_keys=hot)
    assert plain.count() == fact.count()
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_survivor_join_spreads_a_hot_key(spark):
    # A third of the rows share the NULL key; they differ in their other columns.
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, NULL, id) AS k", "id % 997 AS v")
    lab = label_survivors(df, ["k"])
    assert lab.count() == 3000 and lab.where("is_kept").count() == 2001
    assert lab.where("is_kept AND k IS NULL").first().v == 0
    plan = lab._jdf.queryExecution().optimizedPlan().toString()
    assert "_hash" in plan[plan.index("Join"):].split("\n")[0]


def test_hot_keys_are_labelled_like_others(spark):
    # One key holds most rows; the others must be ranked without a join.
    df = spark.range(600).selectExpr("IF(id % 3 = 0, id % 50, -1) AS k", "id % 97 AS v")
    plain, spread = label_survivors(df, ["k"]), label_survivors(df, ["k"], hot_keys=[-1])
    assert plain.exceptAll(spread).count() == 0 and spread.exceptAll(plain).count() == 0
    assert spread.where("is_kept AND k = -1").count() == 1
    assert "row_number" in plain._jdf.queryExecution().optimizedPlan().toString()
