"""E-mail address validation."""

from __future__ import annotations

from pyspark.sql import Column

from refinery.functions.text import _col

# Address pattern the retail rules accept: local part, @, domain, dot, 2+ letters.
EMAIL_PATTERN = r"^[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def is_valid_email(c: Column | str, pattern: str = EMAIL_PATTERN) -> Column:
    """True when the text matches ``pattern`` (Java regex, so ``$`` also accepts
    one final line terminator); NULL for NULL."""
    return _col(c).rlike(pattern)
