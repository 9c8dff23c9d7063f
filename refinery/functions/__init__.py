"""Column expressions: text standardisation, strict number and date readers,
e-mail validation and CSV line inspection.  All are native Spark expressions."""

from refinery.functions.text import (
    trim_spaces,
    standardize,
    restrict_domain,
    recode,
    replace_tokens,
    digits_only,
)
from refinery.functions.numbers import read_int, read_decimal, read_double, digits_to_int
from refinery.functions.dates import parse_date, date_key, date_parts
from refinery.functions.email import is_valid_email, EMAIL_PATTERN

__all__ = [
    "trim_spaces",
    "standardize",
    "restrict_domain",
    "recode",
    "replace_tokens",
    "digits_only",
    "read_int",
    "read_decimal",
    "read_double",
    "digits_to_int",
    "parse_date",
    "date_key",
    "date_parts",
    "is_valid_email",
    "EMAIL_PATTERN",
]
