"""Passages of benchmark items inside documents.

An item is found where ``size`` of its words in a row (all, if it has fewer)
occur in a document.  Such a window is contained in a document only with all
its two-word shingles, so its rarest one is a necessary prefix of it:

1. The shingles of all items are counted over all documents.
2. Every window is indexed under its rarest shingle alone.
3. Where a document holds an indexed shingle, the shingle's place in the window
   says where the window would begin.  It must fit into the document there.
4. What remains is compared as a whole, first by hash and then word by word.

Each document is read where it lies; no text and no shingle is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch
from refinery.llm.sketches import BLOCKS, fold_table
from refinery.llm.terms import clean_terms, item_blocks
from refinery.llm.words import hash_words, windows, word_bounds

BLOCK_BYTES = 8 << 20
PART_BYTES = 1 << 18
HITS = "n_words long, n_hit long, items array<string>, starts array<long>, ends array<long>"
NOTHING = {"items": None, "starts": None, "ends": None}


def _hash_terms(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a clean text.  It is hashed in parts,
    which needs far less memory at once."""
    raw = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_bounds(raw)
    cuts = np.unique([0, *np.searchsorted(starts, np.arange(PART_BYTES, len(raw), PART_BYTES)), len(starts)])
    parts = [np.empty(0, dtype=np.uint64)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        low = starts[a]
        parts.append(hash_words(raw[low : ends[b - 1]], starts[a:b] - low, ends[a:b] - low))
    return starts, ends, np.concatenate(parts)


def _joined(texts: pd.Series) -> Iterator[tuple[bytes, np.ndarray]]:
    """Clean texts joined to about PART_BYTES at once, with the end of each.  Most
    texts are short, and numpy is slow on many short arrays."""
    held, size = [], 0
    for text in texts:
        held.append(clean_terms(text))
        size += len(held[-1]) + 1
        if size >= PART_BYTES:
            yield b" ".join(held), np.cumsum([len(t) + 1 for t in held])
            held, size = [], 0
    if held:
        yield b" ".join(held), np.cumsum([len(t) + 1 for t in held])


def _places(known: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens are known, and where in the sorted ``known``."""
    place = np.searchsorted(known, tokens)
    place[place == len(known)] = 0
    spot = np.flatnonzero(known[place] == tokens) if len(known) else np.empty(0, dtype=np.int64)
    return spot, place[spot]


def _count(texts: DataFrame, known: np.ndarray, widths: list[int]) -> np.ndarray:
    """How often each known shingle occurs in all texts."""
    cells = (len(known) // BLOCKS + 1) * BLOCKS
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        counts = np.zeros(cells, dtype=np.int64)
        for batch in batches:
            for joined, limits in _joined(batch.iloc[:, 0]):
                starts, _, words = _hash_terms(joined)
                last = np.searchsorted(starts, limits) - 1
                for width in widths:
                    tokens = windows(words, width)
                    spot, place = _places(shared.value, tokens)
                    # A pair of words from two texts is no shingle.
                    inside = np.ones(len(words) + 1, dtype=bool)
                    inside[last] = width == 1
                    np.add.at(counts, place[inside[spot]], 1)
        return counts[None, :]

    total = fold_table(texts, sketch, np.add)
    return total[0] if len(total) else np.zeros(cells, dtype=np.int64)


class _Windows:
    """The windows of a block of items, each under its rarest shingle."""

    def __init__(self, block: list[tuple], size: int, texts: DataFrame):
        self.ids = [str(i) for i, _ in block]
        items = [clean_terms(text) for _, text in block]
        self.text = b" ".join(items)
        offset, found, shingles = 0, [], []
        for k, item in enumerate(items):
            starts, ends, words = _hash_terms(item)
            n = min(size, len(words))
            if n:
                first = np.arange(len(words) - n + 1)
                width = min(2, n)
                shingles.append(windows(words, width)[first[:, None] + np.arange(n - width + 1)])
                found.append((first * 0 + k, first * 0 + n, windows(words, n), starts[first] + offset, ends[first + n - 1] + offset))
            offset += len(item) + 1
        self.sizes = sorted({f[1][0] for f in found})
        self.widths = sorted({min(2, int(n)) for n in self.sizes})
        if not found:
            self.keys = np.empty(0, dtype=np.uint64)
            return
        known = np.unique(np.concatenate([s.ravel() for s in shingles]))
        counts = _count(texts, known, self.widths)
        at = [counts[np.searchsorted(known, s)].argmin(axis=1) for s in shingles]
        key = np.concatenate([s[np.arange(len(s)), a] for s, a in zip(shingles, at)])
        order = np.argsort(key, kind="stable")
        self.at = np.concatenate(at)[order]
        self.item, self.length, self.whole, self.begin, self.end = (np.concatenate(f)[order] for f in zip(*found))
        self.keys, self.first, self.many = np.unique(key[order], return_index=True, return_counts=True)

    def find(self, joined: bytes, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, first word) of every window's every occurrence in joined texts,
        and the number of words up to the end of each text."""
        starts, ends, words = _hash_terms(joined)
        last_words = np.searchsorted(starts, limits)
        found = [(np.empty(0, dtype=np.int64),) * 2]
        for width in self.widths:
            spot, place = _places(self.keys, windows(words, width))
            many = self.many[place]
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = np.repeat(self.first[place], many) + nth
            first = np.repeat(spot, many) - self.at[window]
            length = self.length[window]
            text = np.searchsorted(last_words, spot, side="right")
            low, high = np.r_[0, last_words][np.repeat(text, many)], last_words[np.repeat(text, many)]
            fits = (first >= low) & (first + length <= high) & (np.minimum(length, 2) == width)
            found.append((window[fits], first[fits]))
        window, first = (np.concatenate(f) for f in zip(*found))
        if not len(window):
            return window, first, last_words
        equal = np.zeros(len(window), dtype=bool)
        for n in self.sizes:
            same = np.flatnonzero(self.length[window] == n)
            if len(same):
                equal[same] = windows(words, n)[first[same]] == self.whole[window[same]]
        window, first = window[equal], first[equal]
        last = first + self.length[window] - 1
        spans = zip(starts[first].tolist(), ends[last].tolist(), self.begin[window].tolist(), self.end[window].tolist())
        exact = np.array([joined[a:b].split() == self.text[c:d].split() for a, b, c, d in spans], dtype=bool)
        return window[exact], first[exact], last_words


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that overlap or touch as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]]


def find_passages(docs: DataFrame, items: DataFrame, spark: SparkSession, size: int = 10, result: str = "hits") -> DataFrame:
    """``docs`` (with ``text``) with a struct column ``result``: ``n_words``, ``n_hit``
    (words inside a passage), ``items`` (ids of the items found, as sorted text) and
    the passages' ``starts`` and ``ends`` (word positions, end exclusive, touching
    ones joined).  ``items`` holds an id and a text in its first two columns.

    NULL and empty texts have no words and no hits, and items without words are
    found nowhere.  Repeated documents each get their own result; rows of one item
    id count as one item.  An item without an id is listed as ``None``.  Other
    columns stay; one named as ``result`` is replaced.

    Items are sent to the tasks in blocks of BLOCK_BYTES of text.  Only if there are
    several blocks is the table written in between, each block adding to what the
    ones before have found."""
    scratch = Scratch(spark, "passages")
    kept = [c for c in docs.columns if c != result]
    docs = docs.select(*kept, F.lit(None).cast(f"struct<{HITS}>").alias(result))
    blocks = item_blocks(items.select(*items.columns[:2]), BLOCK_BYTES)
    block, step = next(blocks, []), 0
    while True:
        following = next(blocks, None)
        docs = docs.withColumn(result, _finder(_Windows(block, size, docs.select("text")), step > 0, spark)("text", result))
        if following is None:
            return docs
        step += 1
        docs, block = scratch.keep(docs, f"block-{step}"), following


def _finder(index: _Windows, several: bool, spark: SparkSession):
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(HITS)
    def find(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        index, rows = shared.value, []
        for joined, limits in _joined(texts):
            window, first, last_words = index.find(joined, limits)
            before = 0
            for n in last_words:
                old = earlier.iloc[len(rows)] if several else NOTHING
                items, starts, ends = ([] if old[c] is None else old[c] for c in ("items", "starts", "ends"))
                if len(window) and (here := (first >= before) & (first < n)).any():
                    w, at = window[here], first[here] - before
                    items = sorted({*items, *(index.ids[k] for k in np.unique(index.item[w]))})
                    starts, ends = _merged(np.r_[starts, at].astype(np.int64), np.r_[ends, at + index.length[w]].astype(np.int64))
                rows.append((n - before, int(np.sum(ends) - np.sum(starts)), items, starts, ends))
                before = n
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "starts", "ends"])

    return find
