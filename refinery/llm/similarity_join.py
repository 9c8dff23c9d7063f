"""Groups of documents whose word n-gram sets are alike.

Two documents link when the Jaccard similarity of their sets reaches a
threshold.  The join is exact and avoids comparing all pairs:

1. Every n-gram of every text counts into a fixed-size table.  A set is put in
   one global order, rare n-grams first, and only its first few are indexed:
   alike sets share at least one of these.
2. Equal sets are one entry from here on, however many documents hold them.
3. In each n-gram's bucket all entries are checked against one central entry.
   This joins most of a large group of near copies with as many pairs as it
   has members.
4. What is still apart in a bucket is paired, if length, position and a bound
   on the differing n-grams allow the threshold.  Each pair is verified once,
   on whole sets.
5. The verified links are chained into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.components import connected_groups
from refinery.llm.scratch import Scratch
from refinery.llm.sketches import fold_table, has_bits, set_bits
from refinery.llm.words import mix, shingle_set

COUNT_CELLS = 1 << 20
FILTER_BITS = 1 << 25
CLASSES = 128
_CELL = np.uint64(COUNT_CELLS - 1)


def _count_shingles(texts: DataFrame, size: int) -> np.ndarray:
    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(COUNT_CELLS, dtype=np.int64)
        for batch in batches:
            held, n = [], 0
            for text in batch.iloc[:, 0]:
                held.append(shingle_set(text, size) & _CELL)
                n += len(held[-1])
                if n > 1 << 20:
                    counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNT_CELLS)
                    held, n = [], 0
            if held:
                counts += np.bincount(np.concatenate(held).astype(np.int64), minlength=COUNT_CELLS)
        return counts[None, :]

    total = fold_table(texts, sketch, np.add)
    return total[0] if len(total) else np.zeros(COUNT_CELLS, dtype=np.int64)


def _bit_filter(hashes: DataFrame) -> np.ndarray:
    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        held = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for batch in batches:
            set_bits(held, batch.iloc[:, 0].to_numpy() & (FILTER_BITS - 1))
        return held[None, :]

    bits = fold_table(hashes, sketch, np.bitwise_or)
    return bits[0] if len(bits) else np.zeros(FILTER_BITS // 8, dtype=np.uint8)


def _held(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return has_bits(bits, hashes & (FILTER_BITS - 1))


def _classes(shingles: np.ndarray) -> np.ndarray:
    """The set's size in each class of n-grams, by their first bits."""
    return np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=CLASSES)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Which of 256 finer classes hold an odd number of n-grams, as 4 words.  Two
    sets differ in at least as many n-grams as these bits differ."""
    odd = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signature(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def _may_link(percent: int) -> Column:
    """Length and position bounds for entries a and b that share an n-gram at
    positions a.at and b.at of the global order.

    100 * common >= percent * union is the same as
    (100 + percent) * common >= percent * (a.n + b.n)."""
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    common = F.least(a("at"), b("at")) + F.least(a("n") - a("at"), b("n") - b("at"))
    return (100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n"))) & (
        (100 + percent) * common >= percent * (a("n") + b("n"))
    )


def alike_groups(
    docs: DataFrame, spark: SparkSession, size: int = 5, percent: int = 80, scratch: Scratch | None = None
) -> DataFrame:
    """One row per row of ``docs`` (with ``doc_id`` and ``text``): ``doc_id``,
    ``n_shingles`` (the set's size) and ``group_id``, the smallest id that a chain
    of links reaches, the row's own included.

    Words are compared with A-Z lower-cased.  A text shorter than ``size`` words
    is one n-gram; a text without words, or NULL, has an empty set and stays
    alone.  Repeated rows are in one group.  A row without an id links with
    nothing, and its ``group_id`` is NULL."""
    scratch = scratch or Scratch(spark, "similarity-join")
    counts = spark.sparkContext.broadcast(_count_shingles(docs.select("text"), size))

    def index(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingle_set(text, size)
                n = len(found)
                first = n - (percent * n + 99) // 100 + 1 if n else 0
                rare = found[np.lexsort((found, counts.value[(found & _CELL).astype(np.int64)]))[:first]]
                rows.append((_signature(found), n, _parity(found), _classes(found).astype(np.uint32).tobytes(), rare.view(np.int64)))
            yield pd.DataFrame(rows, columns=["entry", "n", "parity", "classes", "rare"])

    indexed = F.pandas_udf(index, "entry long, n long, parity array<long>, classes binary, rare array<long>").asNondeterministic()
    sets = docs.select("doc_id", indexed("text").alias("s")).select("doc_id", "s.*")
    sets = scratch.keep(sets.withColumn("entry", F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("entry"))), "sets")

    # An n-gram held by one entry only links nothing, so its bucket is never built.
    indexed_sets = sets.where("entry IS NOT NULL")
    several = scratch.keep(
        indexed_sets.select("entry", F.explode("rare").alias("gram")).groupBy("gram")
        .agg(F.min("entry").alias("low"), F.max("entry").alias("high")).where("low <> high").select("gram"),
        "several",
    )
    bits = spark.sparkContext.broadcast(_bit_filter(several))

    @F.pandas_udf("array<struct<at:int,gram:long>>")
    def perhaps_several(rare: pd.Series) -> pd.Series:
        return pd.Series([[{"at": k, "gram": g[k]} for k in np.flatnonzero(_held(bits.value, g))] for g in rare], dtype=object)

    spots = indexed_sets.select("entry", "n", F.explode(perhaps_several("rare")).alias("spot")).select("entry", "n", "spot.*")
    found = scratch.keep(spots.join(several, "gram").distinct(), "found")
    centres = found.groupBy("gram").agg(F.min(F.struct("at", "n", "entry")).alias("centre"))
    placed = scratch.keep(found.join(centres, "gram"), "placed")

    entries = sets.where("entry IS NOT NULL").groupBy("entry").agg(
        F.min("doc_id").alias("doc_id"), *(F.max(F.col("parity")[k]).alias(f"p{k}") for k in range(4))
    )
    shared = scratch.keep(entries.join(placed.select("entry").distinct(), "entry"), "shared")
    classes = sets.select("entry", "classes").join(shared, "entry", "left_semi").dropDuplicates(["entry"])
    classes = scratch.keep(classes, "classes")

    def whole_sets(pairs: DataFrame, name: str) -> DataFrame:
        """(entry, grams) of the entries in ``pairs``, each read from one document.

        A fixed-size filter on the ids keeps all other texts where they are."""
        wanted = pairs.select(F.col("x").alias("entry")).union(pairs.select("y")).distinct()
        wanted = scratch.keep(wanted.join(shared, "entry").select("entry", F.xxhash64("doc_id").alias("h")), f"{name}-wanted")
        bits = spark.sparkContext.broadcast(_bit_filter(wanted.select("h")))

        @F.pandas_udf("boolean")
        def perhaps(hashes: pd.Series) -> pd.Series:
            return pd.Series(_held(bits.value, hashes.to_numpy()))

        @F.pandas_udf("entry long, grams binary")
        def grams(texts: pd.Series) -> pd.DataFrame:
            found = [shingle_set(t, size) for t in texts]
            return pd.DataFrame({"entry": [_signature(s) for s in found], "grams": [s.tobytes() for s in found]}, dtype=object)

        texts = docs.where(F.col("doc_id").isNotNull() & perhaps(F.xxhash64("doc_id"))).select(grams.asNondeterministic()("text").alias("s")).select("s.*")
        return scratch.keep(texts.join(wanted, "entry", "left_semi").dropDuplicates(["entry"]), f"{name}-whole")

    def verified(pairs: DataFrame, name: str, done: str | None = None) -> DataFrame:
        @F.pandas_udf("boolean")
        def linked(left: pd.Series, right: pd.Series) -> pd.Series:
            out = []
            for x, y in zip(left, right):
                x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
                common = len(x) + len(y) - len(np.union1d(x, y))
                out.append((100 + percent) * common >= percent * (len(x) + len(y)))
            return pd.Series(out, dtype=bool)

        @F.pandas_udf("boolean")
        def close(left: pd.Series, right: pd.Series) -> pd.Series:
            """Sets differ in at least as many n-grams as the sizes of their classes do."""
            x, y = (np.frombuffer(b"".join(s), dtype=np.uint32).reshape(-1, CLASSES).astype(np.int64) for s in (left, right))
            return pd.Series((100 + percent) * np.abs(x - y).sum(axis=1) <= (100 - percent) * (x + y).sum(axis=1), dtype=bool)

        pairs = pairs.distinct().join(classes.select(F.col("entry").alias("x"), F.col("classes").alias("cx")), "x").join(
            classes.select(F.col("entry").alias("y"), F.col("classes").alias("cy")), "y"
        )
        pairs = pairs.where(close("cx", "cy")).select("x", "y")
        if done:
            pairs = pairs.join(spark.read.parquet(f"{scratch.folder}/{done}-pairs"), ["x", "y"], "left_anti")
        pairs = scratch.keep(pairs, f"{name}-pairs")
        whole = whole_sets(pairs, name)
        both = pairs.join(whole.select(F.col("entry").alias("x"), F.col("grams").alias("gx")), "x").join(
            whole.select(F.col("entry").alias("y"), F.col("grams").alias("gy")), "y"
        )
        return scratch.keep(both.where(linked("gx", "gy")).select("x", "y"), name)

    ends = placed.where("entry <> centre.entry").select(F.struct("entry", "n", "at").alias("a"), F.col("centre").alias("b"))
    ordered = F.least("a.entry", "b.entry").alias("x"), F.greatest("a.entry", "b.entry").alias("y")
    near = verified(ends.where(_may_link(percent)).select(*ordered), "near")
    found = connected_groups(near, scratch, "near")

    # In each bucket, entries outside the central entry's group meet all others.
    group = found.select("node", "root")
    grouped = scratch.keep(
        placed.select("gram", "entry", "n", "at", F.col("centre.entry").alias("centre"))
        .join(group.withColumnRenamed("node", "entry"), "entry", "left")
        .withColumn("root", F.coalesce("root", "entry"))
        .join(group.select(F.col("node").alias("centre"), F.col("root").alias("centre_root")), "centre", "left")
        .join(shared.select("entry", "p0", "p1", "p2", "p3"), "entry")
        .withColumn("apart", F.col("root") != F.coalesce("centre_root", "centre")).drop("centre", "centre_root"),
        "grouped",
    )
    differing = F.expr("bit_count(a.p0 ^ b.p0) + bit_count(a.p1 ^ b.p1) + bit_count(a.p2 ^ b.p2) + bit_count(a.p3 ^ b.p3)")
    a, b = grouped.where("apart").alias("a"), grouped.alias("b")
    far = verified(
        a.join(
            b,
            (F.col("a.gram") == F.col("b.gram")) & (F.col("a.root") != F.col("b.root"))
            & (~F.col("b.apart") | (F.col("a.entry") < F.col("b.entry"))) & _may_link(percent)
            & ((100 + percent) * differing <= (100 - percent) * (F.col("a.n") + F.col("b.n"))),
        ).select(*ordered),
        "far",
        done="near",
    )
    groups = connected_groups(near.unionByName(far), scratch, "all")

    # Each group's smallest document id, then back to the documents.
    rooted = entries.select("entry", "doc_id").join(groups.withColumnRenamed("node", "entry"), "entry", "left")
    rooted = scratch.keep(rooted.select("entry", "doc_id", F.coalesce("root", "entry").alias("root")), "rooted")
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("group_id"))
    named = scratch.keep(rooted.join(smallest, "root").select("entry", "group_id"), "named")
    return sets.select("doc_id", "entry", F.col("n").alias("n_shingles")).join(named, "entry", "left").select(
        "doc_id", "n_shingles", F.coalesce("group_id", "doc_id").alias("group_id")
    )
