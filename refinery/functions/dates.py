"""Strict multi-format date parsing."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.functions.text import _col


def _runs(fmt: str) -> list[str]:
    """Pattern-letter runs and literal characters of a date format, in order."""
    return [m.group(0) for m in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", fmt)]


def _format_pattern(fmt: str) -> str:
    """Regex that a text must match in full before ``fmt`` is tried: each
    pattern letter run becomes that many ASCII digits, other characters stay literal."""
    parts = [f"[0-9]{{{len(t)}}}" if t[0].isalpha() else re.escape(t) for t in _runs(fmt)]
    return r"\A" + "".join(parts) + r"\z"


def _iso_text(c: Column, fmt: str) -> Column | None:
    """For a format made of ``yyyy``, ``MM`` and ``dd`` runs and literal
    separators, the matched text rearranged as ``yyyy-MM-dd``; None otherwise."""
    pos, at = {}, 1
    for t in _runs(fmt):
        if t[0].isalpha():
            if t not in ("yyyy", "MM", "dd") or t in pos:
                return None
            pos[t] = at
        at += len(t)
    if len(pos) != 3:
        return None
    return F.concat(
        F.substring(c, pos["yyyy"], 4), F.lit("-"), F.substring(c, pos["MM"], 2), F.lit("-"), F.substring(c, pos["dd"], 2)
    )


def parse_date(c: Column | str, formats: Sequence[str]) -> Column:
    """Day given by the first format the whole text matches, else NULL.

    Unpadded parts, short years, surrounding white space, time parts, words
    and impossible days such as 30 February give NULL, as do years before 1.
    Once the digit pattern has matched, plain ``yyyy``/``MM``/``dd`` formats
    are rearranged into ISO text and cast, which needs no date formatter."""
    c = _col(c)
    tries = []
    for f in formats:
        iso = _iso_text(c, f)
        value = iso.try_cast("date") if iso is not None else F.try_to_date(c, f)
        tries.append(F.when(c.rlike(_format_pattern(f)), value))
    d = F.coalesce(*tries) if len(tries) > 1 else tries[0]
    return F.when(F.year(d) >= 1, d)


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` key of a date; NULL for NULL."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str, prefix: str = "") -> dict[str, Column]:
    """Integer year, month and day of a date, NULL for a NULL date, keyed by column name."""
    d = _col(d)
    return {f"{prefix}Year": F.year(d), f"{prefix}Month": F.month(d), f"{prefix}Day": F.dayofmonth(d)}
