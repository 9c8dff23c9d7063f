"""Words and word shingles of a text as 64-bit hashes, in numpy.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``.  A word's
hash depends on its bytes alone, never on the process or the machine, so
hashes from different tasks can be joined."""

from __future__ import annotations

import numpy as np

SPACES = np.zeros(256, dtype=bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n-1), modulo 2 ** 64."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = np.concatenate([known, known * step])
    _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~SPACES[raw]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(raw)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(raw) + 1)[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words, in text order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of the text with A-Z lower-cased.  A text of
    fewer words has its whole word sequence as its only shingle; one without
    words has none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    starts, ends = word_bounds(raw)
    words = hash_words(raw, starts, ends)
    return np.unique(windows(words, min(size, len(words)) or 1))
