"""Fixed-size sketches over all rows of a table.

Every task folds its rows into arrays of a fixed size and emits them in
blocks; the blocks are folded again by position, and only the finished array
(its size is a parameter, whatever the input) reaches Spark's driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = 64


def set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits at ``cells`` of a filter held as bytes, eight bits in each."""
    np.bitwise_or.at(bits, cells >> 3, (128 >> (cells & 7)).astype(np.uint8))


def has_bits(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of the bits at ``cells`` are set."""
    return (bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


def fold_table(
    rows: DataFrame,
    sketch: Callable[[Iterator[pd.DataFrame]], np.ndarray],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """``sketch`` turns the batches of one task into a two-dimensional array
    (layers x cells, cells a multiple of 64); ``merge`` combines two arrays of
    the same shape cell by cell, in any order.  An empty table gives no layers."""

    def local(batches):
        array = sketch(batches)
        for k, block in enumerate(np.split(array, BLOCKS, axis=1)):
            if block.any():
                yield pd.DataFrame({"block": [k], "kind": [array.dtype.str], "layers": [len(array)], "cells": [block.tobytes()]})

    def combine(batches):
        merged, shape = {}, {}
        for batch in batches:
            for k, kind, layers, cells in zip(batch.block, batch.kind, batch.layers, batch.cells):
                array = np.frombuffer(cells, dtype=kind).reshape(layers, -1)
                merged[k] = merge(merged[k], array) if k in merged else array
                shape[k] = (kind, layers)
        for k, array in merged.items():
            yield pd.DataFrame({"block": [k], "kind": [shape[k][0]], "layers": [shape[k][1]], "cells": [array.tobytes()]})

    schema = "block int, kind string, layers int, cells binary"
    parts = rows.mapInPandas(local, schema).repartition(BLOCKS, "block").mapInPandas(combine, schema).collect()
    if not parts:
        return np.zeros((0, 0), dtype=np.uint8)
    found = {p.block: np.frombuffer(p.cells, dtype=p.kind).reshape(p.layers, -1) for p in parts}
    empty = np.zeros_like(next(iter(found.values())))
    return np.concatenate([found.get(k, empty) for k in range(BLOCKS)], axis=1)
