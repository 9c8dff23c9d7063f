"""Removal of lines that many documents share.

Two fixed-size bit filters over all lines, one for hashes seen once and one
for hashes seen again, tell which lines may repeat.  Only those are shuffled,
as 128-bit digests, to count their documents exactly and to choose the one
document that keeps the line.  A full filter lets more lines through to the
exact count; it never hides a repeat."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.scratch import Scratch
from refinery.llm.sketches import fold_table, has_bits, set_bits

FILTER_BITS = 1 << 26
_BLANK = " \t\n\v\f\r"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def line_digests(text: str | None, min_chars: int) -> list[bytes | None]:
    """A digest for each line's key; None for keys under ``min_chars``."""
    out: list[bytes | None] = []
    for line in (text or "").split("\n"):
        key = line.strip(_BLANK)
        long = len(key) >= min_chars
        out.append(blake2b(key.translate(_LOWER).encode("utf-8", "surrogatepass"), digest_size=16).digest() if long else None)
    return out


def _cells(digests: list[bytes], bits: int) -> np.ndarray:
    return (np.frombuffer(b"".join(digests), dtype=np.uint64)[::2] & np.uint64(bits - 1)).astype(np.int64)


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.stack([a[0] | b[0], a[1] | b[1] | (a[0] & b[0])])


def _repeat_filter(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """Bits of the hashes that two documents or more may hold."""

    def sketch(batches: Iterator[pd.DataFrame]) -> np.ndarray:
        once, again = layers = np.zeros((2, bits // 8), dtype=np.uint8)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                if own := {d for d in line_digests(text, min_chars) if d}:
                    cells, times = np.unique(_cells(list(own), bits), return_counts=True)
                    set_bits(again, cells[has_bits(once, cells) | (times > 1)])
                    set_bits(once, cells)
        return layers

    layers = fold_table(texts, sketch, _merge)
    return layers[1] if len(layers) else np.zeros(bits // 8, dtype=np.uint8)


def drop_repeated_lines(
    docs: DataFrame,
    spark: SparkSession,
    min_chars: int = 40,
    min_docs: int = 5,
    bits: int = FILTER_BITS,
    result: str = "lines",
) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) and a struct column ``result``:
    ``kept_text``, ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    A key of at least ``min_chars`` characters in at least ``min_docs`` documents
    loses its lines everywhere but in the document with the largest id.  A
    NULL text is one empty line.  Each row counts as a document; rows without
    an id never keep a line that a row with one also holds."""
    scratch = Scratch(spark, "line-dedup")
    again = spark.sparkContext.broadcast(_repeat_filter(docs.select("text"), min_chars, bits))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.doc_id.array, batch.text):
                if own := list({d for d in line_digests(text, min_chars) if d}):
                    hit = has_bits(again.value, _cells(own, bits))
                    found += [d for d, h in zip(own, hit) if h]
                    ids += [doc_id] * int(hit.sum())
            yield pd.DataFrame({"digest": found, "doc_id": ids}, dtype=object)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    # Ids travel as text: pandas would turn whole numbers with NULLs into floats.
    held = scratch.keep(
        docs.select(F.col("doc_id").cast("string"), "text")
        .mapInPandas(suspects, "digest binary, doc_id string")
        .select("digest", F.col("doc_id").cast(id_type).alias("doc_id")),
        "suspects",
    )
    keepers = scratch.keep(
        held.groupBy("digest").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs).select("digest", "keeper"),
        "keepers",
    )
    losses = (
        held.join(keepers, "digest").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("__loser")).agg(F.collect_set("digest").alias("__lost"))
    )

    @F.pandas_udf("kept_text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        rows = []
        for text, digests in zip(texts, lost):
            lines = (text or "").split("\n")
            gone = set(digests) if digests is not None else ()
            kept = [x for x, d in zip(lines, line_digests(text, min_chars)) if d not in gone] if gone else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["kept_text", "n_lines", "n_dropped"], dtype=object)

    joined = docs.join(losses, docs["doc_id"].eqNullSafe(F.col("__loser")), "left")
    return joined.withColumn(result, without(docs["text"], F.col("__lost"))).drop("__loser", "__lost")
