"""K-d trees over letter counts, and the words one edit apart.

One inserted, deleted or replaced letter changes a word's letter counts by at
most one up and one down.  A tree over the counts therefore answers "which
words may be one edit away?" with a small box, and only words in that box have
their letter order compared.  Letters are those of Latin-1."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

PAIR_BYTES = 32 << 20


class Leaf:
    def __init__(self, rows: np.ndarray, number: int):
        self.rows, self.number = rows, number


def letter_matrix(words: list[str], length: int) -> np.ndarray:
    """Latin-1 codes of words that all have ``length`` letters, one row each."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each of 256 letters occurs in each row."""
    out = np.zeros((len(letters), 256), dtype=np.float32)
    for column in letters.T:
        out[np.arange(len(letters)), column] += 1
    return out


def build_tree(counts: np.ndarray, leaf_size: int):
    """(letter, highest count on the left, left, right), or a Leaf of rows.  Rows with
    equal counts stay in one leaf, however many they are."""
    leaves = []

    def grow(rows: np.ndarray):
        if len(rows) > leaf_size:
            part = counts[rows]
            letter = int(part.var(axis=0).argmax())
            values = part[:, letter]
            low, high = values.min(), values.max()
            if low < high:
                split = min(np.floor(np.median(values)), high - 1)
                left = values <= split
                return letter, float(split), grow(rows[left]), grow(rows[~left])
        leaves.append(Leaf(rows, len(leaves)))
        return leaves[-1]

    return grow(np.arange(len(counts))), len(leaves)


def search_boxes(tree, counts: np.ndarray, up: int, down: int) -> Iterator[tuple[Leaf, np.ndarray]]:
    """(leaf, rows of ``counts``) for every leaf whose box holds a point that has at
    most ``up`` letters more and ``down`` letters fewer than the row."""
    zero = np.zeros(len(counts), dtype=np.float32)
    open_nodes = [(tree, np.arange(len(counts)), zero, zero, {})]
    while open_nodes:
        node, rows, more, fewer, box = open_nodes.pop()
        if not len(rows):
            continue
        if isinstance(node, Leaf):
            yield node, rows
            continue
        letter, split, left, right = node
        low, high = box.get(letter, (0.0, np.inf))
        own = counts[rows, letter]
        less = fewer - np.maximum(own - high, 0) + np.maximum(own - split, 0)
        extra = more - np.maximum(low - own, 0) + np.maximum(split + 1 - own, 0)
        a, b = less <= down, extra <= up
        open_nodes.append((left, rows[a], more[a], less[a], box | {letter: (low, split)}))
        open_nodes.append((right, rows[b], extra[b], fewer[b], box | {letter: (split + 1, high)}))


def _groups(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows with equal letter counts side by side: (order, counts of each group,
    first row, size)."""
    order = np.lexsort(np.sort(letters, axis=1).T)
    ordered = np.sort(letters[order], axis=1)
    first = np.flatnonzero(np.r_[True, (ordered[1:] != ordered[:-1]).any(axis=1)])
    return order, letter_counts(ordered[first]), first, np.diff(np.r_[first, len(letters)])


def near_pairs(asking: np.ndarray, held: np.ndarray, report: Callable[[np.ndarray, np.ndarray], None], leaf_size: int = 64) -> None:
    """Report (row of ``asking``, row of ``held``) for the words one edit apart.

    Both are letter matrices; ``held`` has words of the same length or one letter
    longer.  Of two words of the same length, the one with the smaller sum of
    letter codes asks, so each pair is reported once even if both words are on
    both sides."""
    if not len(asking) or not len(held):
        return
    longer = held.shape[1] - asking.shape[1]
    order_a, counts_a, first_a, size_a = _groups(asking)
    order_h, counts_h, first_h, size_h = _groups(held)
    used = np.flatnonzero(counts_a.any(axis=0) | counts_h.any(axis=0))
    # Squares of counts must stay exact, which single precision is up to 2 ** 24.
    kind = np.float32 if held.shape[1] < 2048 else np.float64
    counts_a, counts_h = counts_a[:, used].astype(kind, order="C"), counts_h[:, used].astype(kind, order="C")
    sum_a, sum_h = counts_a @ used.astype(np.float64), counts_h @ used.astype(np.float64)
    square_a, square_h = (counts_a**2).sum(axis=1), (counts_h**2).sum(axis=1)
    most = max(1, PAIR_BYTES // held.shape[1])
    tree, _ = build_tree(counts_h, leaf_size)
    for leaf, rows in search_boxes(tree, counts_a, 1, 1 - longer):
        for start in range(0, len(rows), 1 << 16):
            part = rows[start : start + (1 << 16)]
            apart = square_a[part][:, None] + square_h[leaf.rows] - 2 * (counts_a[part] @ counts_h[leaf.rows].T)
            x, y = np.nonzero(apart == 2 - longer)
            x, y = part[x], leaf.rows[y]
            if not longer:
                smaller = sum_a[x] < sum_h[y]
                x, y = x[smaller], y[smaller]
            # Every word of one group with every word of the other, a bounded number at once.
            many = size_a[x] * size_h[y]
            limits = np.cumsum(many)
            for low in range(0, int(limits[-1]) if len(limits) else 0, most):
                pair = np.arange(low, min(low + most, int(limits[-1])))
                k = np.searchsorted(limits, pair, side="right")
                nth = pair - (limits - many)[k]
                a, h = order_a[first_a[x[k]] + nth // size_h[y[k]]], order_h[first_h[y[k]] + nth % size_h[y[k]]]
                good = _one_edit(asking[a], held[h])
                report(a[good], h[good])


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` is that of ``a`` with one letter replaced or inserted."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    rest = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same + rest >= a.shape[1]
