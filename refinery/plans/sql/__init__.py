"""DuckDB statements of the retail queries whose results are fully determined.

Each ``<query>.sql`` file states, over the raw tables registered as views
under their own names, the rows the Spark job of the same name returns; the
test suite runs both and compares them."""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Query name -> SQL text."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
