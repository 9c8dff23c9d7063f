"""The strict readers against plain-Python reference rules on random text."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from refinery.plans import retail as RT

WS = " \t\n\r\f\x0b"
PIECES = st.sampled_from(["0", "1", "7", "9", "12", "-", "+", ".", "e", "E", " ", "\t", "a", ",", "%", "00", "2147483648"])
TEXTS = st.lists(st.lists(PIECES, min_size=0, max_size=6).map("".join), min_size=20, max_size=60)


def _ref_int(s):
    if s is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", s):
        return None
    v = int(s.strip(WS))
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _ref_decimal(s):
    if s is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", s):
        return None
    try:
        v = Decimal(s.strip(WS)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def _run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", fn("v").alias("out")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_read_int_matches_reference(spark, values):
    assert _run(spark, values, RT.quantity_value) == [_ref_int(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_read_decimal_matches_reference(spark, values):
    assert _run(spark, values, RT.unit_price_value) == [_ref_decimal(v) for v in values]


DAYS = st.builds(lambda y, m, d, f: (y, m, d, f), st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(range(4)))


def _text(y, m, d, f):
    return [f"{y:04d}/{m:02d}/{d:02d}", f"{y:04d}-{m:02d}-{d:02d}", f"{d:02d}-{m:02d}-{y:04d}", f"{d:02d}/{m:02d}/{y:04d}"][f]


def _ref_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


@settings(max_examples=8, deadline=None)
@given(st.lists(DAYS, min_size=20, max_size=60))
def test_dates_match_calendar(spark, parts):
    texts = [_text(*p) for p in parts]
    assert _run(spark, texts, RT.order_date_value) == [_ref_date(y, m, d) for y, m, d, _ in parts]


EMAIL_PIECES = st.sampled_from(["a", "Z", "0", "+", "_", ".", "-", "@", "ex", "com", "c", " ", "é", "\n", "\r\n", "..", "@@"])
EMAILS = st.lists(st.lists(EMAIL_PIECES, min_size=1, max_size=8).map("".join), min_size=20, max_size=60)
EMAIL_RE = r"[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _ref_email(s):
    for end in ("", "\n", "\r\n", "\r", "\u0085", "\u2028", "\u2029"):
        if end and not s.endswith(end):
            continue
        body = s[: len(s) - len(end)] if end else s
        if re.fullmatch(EMAIL_RE, body):
            return True
    return False


@settings(max_examples=8, deadline=None)
@given(EMAILS)
def test_email_matches_reference(spark, values):
    from refinery.functions import is_valid_email

    assert _run(spark, values, is_valid_email) == [_ref_email(v) for v in values]


def _ref_percent(s):
    if s is None:
        return 0.0
    if s == "ten":
        return 0.1
    t = s.strip(" ")
    num = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    if re.fullmatch(num + "%", t):
        return float(t[:-1]) / 100.0
    if re.fullmatch(r"\s*" + num + r"\s*", s):
        return float(s.strip(WS))
    return None


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_percent_discount_matches_reference(spark, values):
    assert _run(spark, values, RT.discount_value_percent) == [_ref_percent(v) for v in values]


LINE_PIECES = st.sampled_from([",", '"', "a", " ", "b,c", '""', "x"])
LINES = st.lists(st.lists(LINE_PIECES, min_size=1, max_size=10).map("".join), min_size=20, max_size=60)


def _ref_fields(line):
    inside, commas = False, 0
    for ch in line:
        if ch == '"':
            inside = not inside
        elif ch == "," and not inside:
            commas += 1
    return commas + 1


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_field_count_matches_quote_toggling(spark, lines):
    from pyspark.sql import functions as F

    from refinery.sources.csv import count_fields

    assert _run(spark, lines, lambda c: count_fields(F.col(c))) == [_ref_fields(v) for v in lines]


WORD_PIECES = st.sampled_from(["electronic", "Home and Living", "FASHION", "active", "Inactive", "male", "FEMALE",
                               "toys", " ", "é", "\t", "x", "Beauté"])
WORDS = st.lists(st.lists(WORD_PIECES, min_size=1, max_size=3).map("".join), min_size=20, max_size=60)


@settings(max_examples=6, deadline=None)
@given(WORDS)
def test_standardisation_laws(spark, values):
    variants = [f"  {v.upper()} " for v in values]
    cat = _run(spark, values, RT.category_value)
    assert _run(spark, variants, RT.category_value) == cat
    assert _run(spark, cat, RT.category_value) == cat
    status = _run(spark, values + variants, RT.status_value)
    assert set(status) <= {"ACTIVE", "INACTIVE", "UNKNOWN"}
    assert status[: len(values)] == status[len(values):]
    gender = _run(spark, values + variants, RT.gender_value)
    assert set(gender) <= {"M", "F", "U"} and gender[: len(values)] == gender[len(values):]


def test_read_decimal_with_huge_exponents(spark):
    values = ["0e2147483648", "-.0E99999999999", "1e-2147483648", "1e2147483648", "999999999999e-1", "5e-1"]
    assert _run(spark, values, RT.unit_price_value) == [Decimal(0), Decimal(0), Decimal(0), None, None, Decimal("0.50")]
