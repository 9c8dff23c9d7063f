"""Terms of texts, and blocks of the texts that are looked for.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased.  Other characters only separate terms."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

# Byte by byte: what stays of a text.
_KEPT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def clean_terms(text: str | None) -> bytes:
    """The text in UTF-8 with A-Z lower-cased and a space for every byte between
    terms.  NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_KEPT)


def item_blocks(items: DataFrame, max_bytes: int) -> Iterator[list[tuple]]:
    """Lists of rows (id, text) that hold about ``max_bytes`` of text each, so that
    one list can be sent to every task however many items there are."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(tuple(row))
        size += len(row[1] or "") + 64
        if size >= max_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block
