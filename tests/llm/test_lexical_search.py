"""Ranked search against a plain score of every document for every item."""

import math
import re
from collections import Counter

import pytest

from refinery.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Made up for the tests: NULLs, blanks, copies, ties and a long text.
DOCS = [
    (1, None), (2, ""), (3, "?!"), (4, "apple pie"), (5, "Apple pie"), (6, "apple apple apple pie tart"), (7, "crème brûlée, pie"), (8, "unrelated words"),
    (9, "apple " * 5000 + "tart"), (None, "apple pie"), (10, "apple pie"), (10, "apple pie"), *((20 + k, f"same copy {k % 3}") for k in range(40)),
]
ITEMS = [(1, "apple"), (2, "Pie apple apple"), (3, None), (4, ""), (5, "nowhere found"), (6, "same copy 1 pie"), (6, "tart"), (7, "BRÛLÉE crème"), (7, "BRÛLÉE crème"), (None, "pie")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, top=10):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(d, c, sum(c.values())) for d, c in held if c]
    total, df, out = sum(n for _, _, n in held), Counter(t for _, c, _ in held for t in c), []
    for item, text in dict.fromkeys(items):
        scored = []
        for doc_id, counts, n in held:
            m, score = 25 + (75 * n * len(held)) // total, 0
            for t in terms(text):
                if tf := counts[t]:
                    score += math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(scored[:top])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_best_documents(spark, data_root, source):
    folder = f"{data_root}/{source}"
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    found = jobs.best_documents(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == brute(read("documents", "doc_id"), read("benchmark", "item_id"))


@pytest.mark.parametrize("leaf", [1, 64])
def test_made_up_documents(spark, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    docs = spark.createDataFrame([(*d, 1) for d in DOCS], "doc_id long, text string, score int")
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, doc_id string")
    for rows in (DOCS, []):
        found = lexical_search.rank_documents(docs if rows else docs.limit(0), items, spark).collect()
        assert sorted(map(tuple, found), key=repr) == brute(rows, ITEMS)
    assert lexical_search.rank_documents(docs, items.limit(0), spark).collect() == []


def test_items_in_several_blocks(spark, monkeypatch):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 300)
    found = lexical_search.rank_documents(docs, items, spark, top=3).collect()
    assert sorted(map(tuple, found), key=repr) == brute(DOCS, ITEMS, top=3)


def test_search_leaves_out_subtrees():
    """A tree of two kinds of documents: a query for one kind never opens the other."""
    import numpy as np

    kinds = [(np.array([k % 2, 2 + k % 50]), np.array([1, 1]), 100, [k]) for k in range(2000)]
    kinds.sort(key=lambda v: tuple(v[0]))
    tree, opened = lexical_search._tree(kinds), []
    scores = lexical_search._Node.scores

    class Watched(lexical_search._Node):
        def scores(self, weights):
            opened.append(self)
            return scores(self, weights)

    def watch(node):
        node.__class__ = Watched
        return 1 + sum(watch(n) for n in node.below if isinstance(n, lexical_search._Node))

    nodes, weights = watch(tree), np.zeros(60, dtype=np.int64)
    weights[[1, 7]] = 1000, 9000
    best = lexical_search._search(tree, weights, [], 10)
    assert [i for _, i in best] == list(range(5, 505, 50)) and len(opened) < nodes / 3
