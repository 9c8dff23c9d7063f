"""Strict number readers.

Spark's casts accept more than the cleaning rules allow (they trim
control characters, and the floating-point cast takes ``NaN``, ``1d`` or hex
literals).  Each reader first checks the whole text against a pattern and
only then uses ``try_cast``, so results do not depend on ANSI mode and bad
text gives NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from refinery.functions.text import _col, digits_only

# Optional surrounding white space, an optional sign and ASCII digits.
INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Zero with any exponent, or an exponent so far below zero that nothing is left. Spark's
# cast gives NULL for exponents beyond the 32-bit range.
VANISHING_TEXT = r"\A\s*[+-]?((0+(\.0*)?|\.0+)[eE]|[0-9.]+[eE]-0*[1-9][0-9]{9})"


def read_int(c: Column | str) -> Column:
    """Whole number in 32-bit range, else NULL (``2.5``, ``1e2``, overflow, words)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def read_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal number rounded half away from zero to ``scale``; NULL on bad text or overflow."""
    c = _col(c)
    kind = DecimalType(precision, scale)
    vanishing = F.when(c.rlike(VANISHING_TEXT), F.lit(0).cast(kind))
    return F.when(c.rlike(DECIMAL_TEXT), F.coalesce(c.try_cast(kind), vanishing))


def read_double(c: Column | str) -> Column:
    """Decimal number as a double; NULL where the text is not a plain number."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def digits_to_int(c: Column | str, pattern: str = "[^0-9]") -> Column:
    """Keep only the digits and read them as an int; empty text or overflow give NULL."""
    return digits_only(c, pattern).try_cast("int")
