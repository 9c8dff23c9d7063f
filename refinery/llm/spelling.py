"""Spelling variants: rare words that are one edit away from a common one.

Words are compared by trees over their letter counts (see ``letter_tree``):

1. Every document counts its words, and Spark adds them up.
2. For each word length a small tree, grown on a bounded sample of words, cuts
   the words into regions of letter counts.  The sample decides how even the
   regions are, never what is found.
3. Each word lies in one region and asks in the few others that its box reaches,
   among words of its own length and of one letter more.  A region that is too
   large is cut into blocks, so one task never holds all of it.
4. Every task compares its block and returns, per word, how many near words it
   found and the most frequent one.  Pairs never leave the task."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.letter_tree import build_tree, letter_counts, letter_matrix, near_pairs, search_boxes
from refinery.llm.scratch import Scratch

SAMPLE = 20_000
REGION_WORDS = 20_000
BLOCK_WORDS = 40_000
HELD_WORDS = 500_000


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): runs of A-Z, a-z and U+00C0 to U+00FF in the ``text`` of all rows,
    with A-Z lower-cased, that have enough letters and occur often enough."""
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def counted(held: Counter) -> pd.DataFrame:
        # Bytes lower only A-Z.
        return pd.DataFrame({"word": [w.encode().lower().decode() for w in held], "n": list(held.values())}, dtype=object)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Counter()
        for batch in batches:
            for text in batch.text:
                held.update(runs.findall(text or ""))
                if len(held) > HELD_WORDS:
                    yield counted(held)
                    held = Counter()
        yield counted(held)

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _regions(words: DataFrame) -> dict:
    """For each word length: a tree whose leaves are regions, and the first region's number."""
    trees, number = {}, 0
    for length, n in sorted(map(tuple, words.groupBy(F.length("word")).count().collect())):
        share = max(1, n // SAMPLE)
        sample = words.where((F.length("word") == length) & (F.pmod(F.xxhash64("word"), F.lit(share)) == 0)) if n > REGION_WORDS else None
        # The hash picks about SAMPLE words; the limit only bounds what reaches Spark's driver.
        known = [r.word for r in sample.select("word").limit(2 * SAMPLE).collect()] if sample is not None else []
        counts = letter_counts(letter_matrix(known, length)) if known else np.zeros((0, 256), dtype=np.float32)
        tree, leaves = build_tree(counts, max(1, len(known) * REGION_WORDS // n))
        trees[length] = tree, number
        number += leaves
    return trees


def _larger(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches are small, since they often hold whole texts; words fit in by thousands."""
    while held := list(islice(batches, 256)):
        yield pd.concat(held, ignore_index=True).astype(object)


def _placed(words: DataFrame, trees: dict) -> DataFrame:
    """(region, held, word, n): each word in its own region, and asking in those where
    words one edit away may lie."""
    shared = words.sparkSession.sparkContext.broadcast(trees)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _larger(batches):
            for length, part in batch.groupby(batch.word.map(len)):
                counts = letter_counts(letter_matrix(part.word.tolist(), length))
                for held, reach, up, down in ((True, length, 0, 0), (False, length, 1, 1), (False, length + 1, 1, 0)):
                    if reach in shared.value:
                        tree, first = shared.value[reach]
                        for leaf, rows in search_boxes(tree, counts, up, down):
                            yield part.iloc[rows].assign(region=first + leaf.number, held=held)[["region", "held", "word", "n"]]

    return words.mapInPandas(place, "region int, held boolean, word string, n long")


def _compare(block: pd.DataFrame) -> pd.DataFrame:
    """Per word of a block: near words found, and the most frequent of them."""
    words, n = block.word.to_numpy(dtype=object), block.n.to_numpy()
    length, held = block.word.map(len).to_numpy(), block.held.to_numpy()
    by_preference = np.lexsort((np.argsort(np.argsort(words)), -n))
    preference = np.empty(len(words), dtype=np.int64)
    preference[by_preference] = np.arange(len(words))
    n_near, best = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(words))

    def letters(rows: np.ndarray) -> np.ndarray:
        return letter_matrix(words[rows].tolist(), length[rows[0]])

    to = np.flatnonzero(held)
    for size in np.unique(length[~held]) if len(to) else ():
        by = np.flatnonzero(~held & (length == size))

        def report(a: np.ndarray, h: np.ndarray) -> None:
            for x, y in ((by[a], to[h]), (to[h], by[a])):
                np.add.at(n_near, x, 1)
                np.minimum.at(best, x, preference[y])

        near_pairs(letters(by), letters(to), report)
    found = np.flatnonzero(n_near)
    form = by_preference[best[found]]
    return pd.DataFrame({"word": words[found], "n_near": n_near[found], "form": words[form], "form_n": n[form]}, dtype=object)


def group_variants(words: DataFrame, spark: SparkSession, ratio: int = 10, scratch: Scratch | None = None) -> DataFrame:
    """``words`` (distinct ``word`` of Latin-1 letters, and ``n``) with ``n_near``, the
    number of words one inserted, deleted or replaced letter away; ``form``, the
    most frequent of these (of equals the first in code-point order) if it is
    ``ratio`` times as frequent as the word, else NULL; ``form_n``, its count; and
    ``root``, where following the forms ends, the word itself if it has none.

    Words that are NULL or empty are left out, and no words give no rows.  Other
    columns are ignored."""
    scratch = scratch or Scratch(spark, "spelling")
    words = scratch.keep(words.where("word <> ''").select("word", F.col("n").cast("long").alias("n")), "words")
    placed = scratch.keep(_placed(words, _regions(words)), "placed")

    # Blocks of a region's words meet blocks of the words that ask there.
    size = placed.groupBy("region").agg(F.count_if("held").alias("to"), F.count_if(~F.col("held")).alias("by"))
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / BLOCK_WORDS)).cast("int").alias(n)
    cut = placed.join(size.select("region", blocks("to"), blocks("by")), "region")
    own = lambda n: F.pmod(F.xxhash64("word"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cut = cut.withColumn("to_block", F.explode(F.when(F.col("held"), F.array(own("to"))).otherwise(every("to"))))
    cut = cut.withColumn("by_block", F.explode(F.when(F.col("held"), every("by")).otherwise(F.array(own("by")))))
    near = cut.groupBy("region", "to_block", "by_block").applyInPandas(_compare, "word string, n_near long, form string, form_n long")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))

    found = words.join(near, "word", "left").withColumn("kept", -F.col("best.order") >= ratio * F.col("n"))
    found = scratch.keep(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("kept"), F.col("best.form")).alias("form"),
            F.when(F.col("kept"), -F.col("best.order")).alias("form_n"),
        ),
        "found",
    )
    roots = _follow(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), scratch)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _follow(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) where the roots have no form themselves.  Each step doubles the
    distance covered, and forms only lead to more frequent words, so few are needed."""
    step = 0
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        new = forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        new = scratch.keep(new, f"roots-{step}")
        forms, step = new.select("word", "root"), step + 1
        if new.where("moved").isEmpty():
            return forms
