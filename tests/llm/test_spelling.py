"""Spelling variants against a comparison of all words with all their edits."""

import random
import re
from collections import Counter

import pytest

from refinery.llm import spelling

#: Made up for the tests: variants of one word, chains of forms, ties and accents.
TEXTS = (
    ["language languages lenguage langage Language"] * 12 + ["languague languagues"] * 2 + ["langués languéges ÉCLAIRS éclairs Éclairs"] * 3
    + [None, "", "short words only", "éclairs éclairz éclairy " * 40, "x" * 3000 + " " + "x" * 2999 + " " + "x" * 3000 + " " + "x" * 2999]
)


def count(texts):
    held = Counter()
    for text in texts:
        held.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    return {w: n for w, n in held.items() if n >= 2 and len(w) >= 7}


def brute(counts, ratio=10):
    def edits(w):
        for k in range(len(w) + 1):
            if k < len(w):
                yield "-", w[:k] + w[k + 1 :]
                yield "?", w[:k] + "*" + w[k + 1 :]

    held = {}
    for w in counts:
        for key in set(edits(w)):
            held.setdefault(key, set()).add(w)
    near = {
        w: {v for kind, x in edits(w) if kind == "?" for v in held[kind, x]} | {x for kind, x in edits(w) if kind == "-" and x in counts}
        | held.get(("-", w), set()) for w in counts
    }
    form = {}
    for w, n in counts.items():
        best = min(near[w] - {w}, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * n:
            form[w] = best
    out = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n, len(near[w] - {w}), counts.get(form.get(w))))
    return sorted(out)


def variants(spark, words):
    found = spelling.group_variants(words, spark)
    return sorted(tuple(r) for r in found.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_made_up_texts(spark):
    docs = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, word string")
    assert variants(spark, spelling.count_words(docs)) == brute(count(TEXTS))
    assert variants(spark, spelling.count_words(docs.limit(0))) == []


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    assert variants(spark, spelling.count_words(docs)) == brute(count(r.text for r in docs.select("text").collect()))


@pytest.mark.parametrize("size", [3, 40])
def test_many_regions_and_blocks(spark, monkeypatch, size):
    """Few letters, so that many words have the same letter counts."""
    random.seed(size)
    counts = {"".join(random.choices("abcdé", k=random.randint(5, 7))): random.randint(1, 500) for _ in range(1500)}
    for name in ("SAMPLE", "REGION_WORDS", "BLOCK_WORDS"):
        monkeypatch.setattr(spelling, name, size * 10)
    words = spark.createDataFrame([*counts.items(), (None, 1), ("", 3)], "word string, n int")
    assert variants(spark, words) == brute(counts)
