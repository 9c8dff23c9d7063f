"""String standardisation expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends; tabs, no-break spaces and line breaks stay."""
    return F.trim(_col(c))


def _mapped(c: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    expr = None
    for src, dst in mapping.items():
        cond = c.isNull() if src is None else (c == F.lit(src))
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return otherwise if expr is None else expr.otherwise(otherwise)


def standardize(c: Column | str, synonyms: Mapping[str, str] | None = None) -> Column:
    """Trim spaces, upper-case, then replace exact synonyms; other values pass through."""
    norm = F.upper(trim_spaces(c))
    return _mapped(norm, synonyms or {}, norm)


def restrict_domain(c: Column | str, allowed: Iterable[str], default: str) -> Column:
    """Keep values in ``allowed``; everything else, NULL included, becomes ``default``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))


def recode(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact values through ``mapping``; anything else, NULL included, becomes ``default``."""
    return _mapped(_col(c), mapping, F.lit(default))


def replace_tokens(c: Column | str, tokens: Mapping[str | None, str]) -> Column:
    """Exact, case-sensitive token replacement; a ``None`` key replaces NULL."""
    c = _col(c)
    return _mapped(c, tokens, c)


def digits_only(c: Column | str, pattern: str = "[^0-9]") -> Column:
    """Delete every character matching ``pattern`` (by default, every non-ASCII-digit)."""
    return F.regexp_replace(_col(c), pattern, "")
