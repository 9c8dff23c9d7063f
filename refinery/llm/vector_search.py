"""Exact nearest vectors by inner product, grouped by pivots.

A bounded sample of vectors serves as pivots, and every vector belongs to the
pivot it is closest to.  A group's summary is its pivot and its radius r, so
for any member x, q.x <= q.pivot + |q| * r.  The pivots are rows themselves:
their k-th best score is a score that q surely reaches.  A query therefore
goes only to the groups whose bound is not below it, and each group, cut into
blocks of bounded size, is solved where it lies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch

PIVOTS = 64
BLOCK_ROWS = 4096
_LONG = 2**63 - 1


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component as long; NULL for a vector that is
    NULL, empty or holds a NULL or non-finite component."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(vectors, width: int | None = None) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros."""
    vectors = [np.asarray(v, dtype=np.int64) for v in vectors]
    out = np.zeros((len(vectors), max([width or 0, *map(len, vectors)])), dtype=np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products, as floats where these are exact; beyond the range
    of a long they stop at its ends."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    largest = width * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    if largest < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -_LONG - 1, _LONG).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def nearest(
    data: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` highest inner products of each query with all rows of ``data``
    but those of its own id: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``vector`` (array of long).  Rows with a NULL
    id or vector take no part.  Vectors of differing length are filled with
    zeros, and ties go to the smaller id."""
    spark = data.sparkSession
    scratch = Scratch(spark, "vector-search")
    data, queries = (t.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL") for t in (data, queries))
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
    schema = "query_id long, rank int, vec_id long, score long"
    if not sample:
        return spark.createDataFrame([], schema)
    ids, centres = np.array([r.vec_id for r in sample]), _matrix([r.vector for r in sample])
    centres_squared = (centres.astype(float) ** 2).sum(axis=1)

    @F.pandas_udf("pivot int, distance double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        x = _matrix(vectors, centres.shape[1]).astype(float)
        c = np.pad(centres, ((0, 0), (0, x.shape[1] - centres.shape[1])))
        near = np.argmin(centres_squared[None, :] - 2 * (x @ c.T.astype(float)), axis=1)
        return pd.DataFrame({"pivot": near.astype(np.int32), "distance": np.sqrt(((x - c[near]) ** 2).sum(axis=1))})

    placed = scratch.keep(data.withColumn("at", place("vector")).select("vec_id", "vector", "at.*"), "placed")
    summary = placed.groupBy("pivot").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    groups = np.array(sorted(r.pivot for r in summary))
    radius = np.array([r.radius for r in sorted(summary, key=lambda r: r.pivot)]) * (1 + 1e-9) + 1e-6
    blocks = {r.pivot: -(-r.n // block_rows) for r in summary}

    # Queries in order of their own pivot fill parts of bounded size, so that a part's queries need much the same groups.
    queries = scratch.keep(queries.distinct().withColumn("own", place("vector")["pivot"]), "queries")
    per_pivot = {r.own: r["count"] for r in queries.groupBy("own").count().collect()}
    first = dict(zip(sorted(per_pivot), np.cumsum([0, *(per_pivot[p] for p in sorted(per_pivot))]).tolist()))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            q = _matrix(batch.vector, centres.shape[1])
            scores = _products(q, centres)
            bound = scores[:, groups].astype(float) + np.sqrt((q.astype(float) ** 2).sum(axis=1))[:, None] * radius
            rows = []
            for name, vector, own, h, s, b in zip(batch.vec_id, batch.vector, batch.own, batch.h, scores, bound):
                part = int(first[own] + h * per_pivot[own]) // block_rows
                others = np.sort(s[ids != name])
                reached = float(others[-k]) if len(others) >= k else -np.inf
                needed = groups[b + 1e-9 * np.abs(b) >= reached]
                rows += [(name, vector, int(g), n, part) for g in needed for n in range(blocks[g])]
            yield pd.DataFrame(rows, columns=["vec_id", "vector", "pivot", "block", "part"])

    spot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)
    asked = queries.withColumn("h", spot).mapInPandas(send, "vec_id long, vector array<long>, pivot int, block int, part int")
    asked = scratch.keep(asked, "asked")
    block = F.create_map(*[F.lit(v) for p, n in blocks.items() for v in (p, n)])[F.col("pivot")]
    held = placed.withColumn("block", F.pmod(F.hash("vec_id"), block).cast("int"))
    needed = asked.select(F.col("pivot").alias("group"), F.col("part").alias("to")).distinct()
    held = held.join(needed, F.col("pivot") == F.col("group")).withColumn("part", F.col("to"))

    def solve(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({c: [] for c in ("query_id", "rank", "vec_id", "score")})
        names, x = held.vec_id.to_numpy(), _matrix(held.vector)
        out = []
        for at in range(0, len(asked), 256):
            some = asked.iloc[at : at + 256]
            for own, scores in zip(some.vec_id, _products(_matrix(some.vector), x)):
                mine = names != own
                best = _best(scores[mine], names[mine], k)
                out += [(own, 0, v, s) for v, s in zip(names[mine][best].tolist(), scores[mine][best].tolist())]
        return pd.DataFrame(out, columns=["query_id", "rank", "vec_id", "score"])

    key = ["pivot", "block", "part"]
    found = asked.groupBy(*key).cogroup(held.select("vec_id", "vector", *key).groupBy(*key)).applyInPandas(solve, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
