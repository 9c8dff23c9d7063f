"""Benchmark passages against a plain search for every window."""

import hashlib
import re

import pytest

from refinery.llm import decontamination, jobs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PASSAGE = "The quick brown fox jumps over the lazy dog while ten more words follow it home"
#: Made up for the tests: NULLs, blanks, short items, repeated rows and odd characters.
DOCS = [
    (1, None), (2, ""), (3, "..!"), (4, PASSAGE), (4, PASSAGE), (5, f"x {PASSAGE.upper()}, {PASSAGE}!"), (6, PASSAGE[:40]),
    (7, "la la la la la la la la la la la la la la"), (8, "It's a café au lait, señor"), (9, "one - two"), (10, "w " * 3000 + PASSAGE + " v" * 3000),
]
ITEMS = [
    (1, PASSAGE), (2, "one two"), (3, None), (4, ""), (5, "la " * 12), (6, "CAFÉ au lait"), (7, "fox"), (7, "dog"), (10, "over the lazy"),
    (11, "s a"), (12, PASSAGE), (12, PASSAGE), (None, "señor"),
]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size=10):
    out = []
    held = {}
    for item, text in items:
        words = terms(text)
        n = min(size, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            held.setdefault(tuple(words[k : k + n]), set()).add(str(item))
    for doc_id, text in docs:
        words, hit, found = terms(text), set(), set()
        for n in {len(w) for w in held}:
            for k in range(len(words) - n + 1):
                if ids := held.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return out


@pytest.mark.parametrize("source", ["made up", "sf0.001", "odd"])
def test_benchmark_passages(spark, data_root, tmp_path, source):
    if source == "made up":
        folder = str(tmp_path)
        spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, hits string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    else:
        folder = f"{data_root}/{source}"
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    found = jobs.benchmark_passages(spark, folder).drop("starts", "ends").collect()
    assert sorted(map(tuple, found)) == sorted(brute(read("documents", "doc_id"), read("benchmark", "item_id")))


def test_items_in_several_blocks(spark, monkeypatch):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = decontamination.find_passages(docs, items, spark, size=4).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "PART_BYTES", 64)
    assert sorted(decontamination.find_passages(docs, items, spark, size=4).collect()) == sorted(whole)


def test_no_rows(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontamination.find_passages(docs.limit(0), items, spark).collect() == []
    assert {r.hits.n_hit for r in decontamination.find_passages(docs, items.limit(0), spark).collect()} == {0}
