"""The best documents for each query text, by exact ranked lexical search.

A document scores the sum over the query's terms t, repeats included, of
``weight(t) * (10**9 * tf div (1000 * tf + 8 * m))``: tf is how often it holds t,
the weight grows with t's rarity and m with the document's length.

1. One pass over the texts keeps, for every document, only the terms that some
   query holds, with tf.  All statistics come from these and from the lengths.
2. Every task puts its documents in a tree of term paths, the most frequent
   terms first, so documents that begin alike share a path.  Every subtree knows
   the greatest tf of each of its terms and its smallest m.
3. A document can't score above the score of those two.  For each query the
   tree is searched depth first, best subtree first, leaving out the subtrees
   that can't reach the best documents found so far.
4. The tasks' best documents are ranked once more, a few per query and task."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refinery.llm.scratch import Scratch
from refinery.llm.sketches import BLOCKS, fold_table
from refinery.llm.terms import clean_terms, item_blocks
from refinery.operators.model import top_k_per_group

BLOCK_BYTES = 8 << 20
TREE_TERMS = 4_000_000
LEAF = 64


def _term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], spark: SparkSession) -> DataFrame:
    """(doc_id, n, terms, tfs): a document's length and its terms of the vocabulary."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("n long, terms binary, tfs binary")
    def restrict(texts: pd.Series) -> pd.DataFrame:
        numbers, rows = shared.value, []
        for text in texts:
            words = clean_terms(text).split()
            counts = Counter(words)
            held = sorted((numbers[w], counts[w]) for w in counts.keys() & numbers.keys())
            terms, tfs = np.array(held, dtype=np.int32).reshape(-1, 2).T
            rows.append((len(words), terms.tobytes(), tfs.tobytes()))
        return pd.DataFrame(rows, columns=["n", "terms", "tfs"])

    return docs.select("doc_id", restrict("text").alias("v")).select("doc_id", "v.*")


def _documents_holding(vectors: DataFrame, n_terms: int) -> np.ndarray:
    cells = (n_terms // BLOCKS + 1) * BLOCKS

    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.iloc[:, 0]), dtype=np.int32), minlength=cells)
        return counts[None, :]

    total = fold_table(vectors.select("terms"), sketch, np.add)
    return (total[0] if len(total) else np.zeros(cells, dtype=np.int64))[:n_terms]


class _Node:
    """Rows of (terms, tfs, m): the documents of a leaf, or a summary of each
    subtree below an inner node.  ``below`` holds the documents' ids or the nodes."""

    def __init__(self, row: np.ndarray, term: np.ndarray, tf: np.ndarray, m: np.ndarray, below: list):
        self.row, self.term, self.tf, self.m, self.below = row, term, tf, m, below

    def scores(self, weights: np.ndarray) -> np.ndarray:
        weight = weights[self.term]
        held = np.flatnonzero(weight)
        tf, row = self.tf[held], self.row[held]
        total = np.zeros(len(self.m), dtype=np.int64)
        np.add.at(total, row, weight[held] * ((1_000_000_000 * tf) // (1000 * tf + 8 * self.m[row])))
        return total

    def summary(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Greatest tf of every term, and the smallest m."""
        order = np.lexsort((-self.tf, self.term))
        terms, first = np.unique(self.term[order], return_index=True)
        return terms, self.tf[order][first], int(self.m.min())


def _stacked(parts: list[tuple[np.ndarray, np.ndarray, int]], below: list) -> _Node:
    terms, tfs, m = zip(*parts)
    row = np.repeat(np.arange(len(parts)), [len(t) for t in terms])
    return _Node(row, np.concatenate(terms).astype(np.int64), np.concatenate(tfs).astype(np.int64), np.array(m, dtype=np.int64), below)


def _tree(vectors: list[tuple], depth: int = 0) -> _Node:
    """``vectors``: (terms, tfs, m, ids), sorted by their terms, which agree up to
    ``depth``.  Neighbouring small subtrees share a leaf."""
    if len(vectors) <= LEAF:
        return _stacked([v[:3] for v in vectors], [v[3] for v in vectors])
    while True:
        following = np.array([v[0][depth] if len(v[0]) > depth else -1 for v in vectors])
        cuts = np.flatnonzero(np.diff(following)) + 1
        if len(cuts) or following[0] < 0:
            break
        depth += 1
    if not len(cuts):
        # All have the same terms and differ in tf or m only.
        cuts = np.arange(LEAF, len(vectors), LEAF)
    nodes, start, previous = [], 0, 0
    for end in [*cuts.tolist(), len(vectors)]:
        if end - start > LEAF and previous > start:
            nodes.append(_tree(vectors[start:previous], depth))
            start = previous
        previous = end
    nodes.append(_tree(vectors[start:], depth))
    return nodes[0] if len(nodes) == 1 else _stacked([n.summary() for n in nodes], nodes)


def _search(root: _Node, weights: np.ndarray, best: list[tuple], top: int) -> list[tuple]:
    """``best``, (-score, id) of at most ``top`` documents, with the tree's better ones."""
    open_nodes = [(math.inf, root)]
    while open_nodes:
        bound, node = open_nodes.pop()
        least = -best[-1][0][0] if len(best) == top else 1
        if bound < least:
            continue
        scores = node.scores(weights)
        good = np.flatnonzero(scores >= least)
        if isinstance(node.below[0], _Node):
            open_nodes += [(scores[k], node.below[k]) for k in good[np.argsort(scores[good], kind="stable")]]
        elif len(good):
            found = [((-int(scores[k]), i is None, 0 if i is None else i), i) for k in good for i in node.below[k]]
            best = sorted([*best, *found], key=lambda b: b[0])[:top]
    return best


def rank_documents(docs: DataFrame, items: DataFrame, spark: SparkSession, top: int = 10, scratch: Scratch | None = None) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each row of ``items`` (an
    id and a text in its first two columns): the item's id, ``rank`` from 1,
    ``doc_id`` and ``score``.  Only scores above 0 count; equal scores rank by
    ascending id, a NULL id last.

    NULL and empty texts hold no terms, so they find nothing and are never found.
    Repeated documents are ranked one by one; equal rows of ``items`` are answered
    once.  Other columns are ignored; the item's id can't be named as a result column.  Items are searched for in blocks of
    BLOCK_BYTES of text, each with a pass of its own over the documents."""
    scratch = scratch or Scratch(spark, "lexical-search")
    item_id = items.columns[0]
    asked = items.select(*items.columns[:2]).distinct()
    fields = [StructField("item", LongType()), StructField(item_id, items.schema[0].dataType),
              StructField("doc_id", docs.schema["doc_id"].dataType), StructField("score", LongType())]
    answers = [spark.createDataFrame([], StructType(fields))]
    for k, block in enumerate(item_blocks(asked, BLOCK_BYTES)):
        answers.append(_best_in_tasks(docs, block, StructType(fields), top, scratch, f"block-{k}"))
    ranked = [
        top_k_per_group(a, ["item"], [F.desc("score"), F.asc_nulls_last("doc_id")], top).select(item_id, "rank", "doc_id", "score")
        for a in answers
    ]
    return reduce(DataFrame.union, ranked)


def _best_in_tasks(docs: DataFrame, block: list[tuple], schema: StructType, top: int, scratch: Scratch, name: str) -> DataFrame:
    spark = docs.sparkSession
    asked = [Counter(clean_terms(text).split()) for _, text in block]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*asked)))}
    vectors = scratch.keep(_term_vectors(docs, vocabulary, spark), name)
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = _documents_holding(vectors, len(vocabulary))
    # The most frequent term comes first in every path.
    place = np.empty(len(vocabulary), dtype=np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding]
    queries = []
    for (item, _), counts in zip(block, asked):
        numbers = [vocabulary[t] for t in counts]
        queries.append((item, place[numbers], np.array([weight[v] * n for v, n in zip(numbers, counts.values())], dtype=np.int64)))
    shared = spark.sparkContext.broadcast((place, queries))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, queries = shared.value
        best, weights = [[] for _ in queries], np.zeros(len(place), dtype=np.int64)
        for tree in _trees(batches, place, n_docs, n_terms, top):
            for k, (_, terms, values) in enumerate(queries):
                weights[terms] = values
                best[k] = _search(tree, weights, best[k], top)
                weights[terms] = 0
        rows = [(k, queries[k][0], i, -key[0]) for k, found in enumerate(best) for key, i in found]
        yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    return vectors.where("length(terms) > 0").mapInPandas(search, schema)


def _trees(batches: Iterator[pd.DataFrame], place: np.ndarray, n_docs: int, n_terms: int, top: int) -> Iterator[_Node]:
    """Trees over the task's documents, TREE_TERMS terms in each.  Of documents with
    equal terms, tf and length only the ``top`` smallest ids can be among the best."""
    held, size = {}, 0
    for batch in batches:
        for doc_id, n, terms, tfs in zip(batch.doc_id.astype(object), batch.n, batch.terms, batch.tfs):
            ids = held.setdefault((terms, tfs, n), [])
            size += len(terms) // 4 if not ids else 0
            ids.append(None if pd.isna(doc_id) else doc_id)
            if len(ids) > 4 * top:
                ids[:] = sorted(ids, key=lambda i: (i is None, 0 if i is None else i))[:top]
        if size >= TREE_TERMS:
            yield _planted(held, place, n_docs, n_terms)
            held, size = {}, 0
    if held:
        yield _planted(held, place, n_docs, n_terms)


def _planted(held: dict, place: np.ndarray, n_docs: int, n_terms: int) -> _Node:
    vectors = []
    for (terms, tfs, n), ids in held.items():
        placed = place[np.frombuffer(terms, dtype=np.int32)]
        order = np.argsort(placed)
        m = 25 + (75 * int(n) * n_docs) // n_terms
        vectors.append((placed[order], np.frombuffer(tfs, dtype=np.int32)[order], m, ids))
    vectors.sort(key=lambda v: v[0].astype(">u4").tobytes())
    return _tree(vectors)
