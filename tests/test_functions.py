"""Edge cases of the column rules, run with ANSI mode on and off."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from refinery.functions import is_valid_email
from refinery.plans import retail as RT
from refinery.sources.csv import count_fields, parse_csv_lines


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r.out for r in rows]


def test_order_dates(spark, ansi):
    values = ["2024/04/03", "2024-04-03", "03-04-2024", "03/04/2024", "2024-4-3", "2024-02-30",
              "03-04-24", " 2024-04-03", "2024-04-03 10:00:00", "0000-01-01", "12024-04-03", "soon", None]
    got = _apply(spark, values, RT.order_date_value)
    d = dt.date(2024, 4, 3)
    assert got == [d, d, d, d] + [None] * 9


def test_customer_dates_trim_spaces_only(spark, ansi):
    got = _apply(spark, [" 1990-01-31 ", "\t1990-01-31", "31-02-1970", "31/01/1990"], RT.customer_date_value)
    assert got == [dt.date(1990, 1, 31), None, None, dt.date(1990, 1, 31)]


def test_category(spark, ansi):
    values = [" electronic ", "Home and Living", "fashion", "toys", "\tToys", "Beauté", None, "ELECTRONICS"]
    got = _apply(spark, values, RT.category_value)
    assert got == ["ELECTRONICS", "HOME & LIVING", "CLOTHING", "TOYS", "\tTOYS", "BEAUTÉ", None, "ELECTRONICS"]
    assert _apply(spark, got, RT.category_value) == got


def test_status_and_gender(spark, ansi):
    assert _apply(spark, ["active", " Inactive ", "pending", "Blocked", "", None], RT.status_value) == [
        "ACTIVE", "INACTIVE", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert _apply(spark, ["male", " Female", "M", "F", "Other", None, ""], RT.gender_value) == [
        "M", "F", "U", "U", "U", "U", "U"]


def test_discount(spark, ansi):
    values = [None, "5%", "ten", "10%", "0.15", "15%", "Ten", " 0.2 ", "10", "-0.5"]
    assert _apply(spark, values, RT.discount_text) == ["0", "0", "0.1", "0.1", "0.15", "15%", "Ten", " 0.2 ", "10", "-0.5"]
    assert _apply(spark, values, RT.discount_value) == [0.0, 0.0, 0.1, 0.1, 0.15, None, None, 0.2, 10.0, -0.5]


def test_discount_percent(spark, ansi):
    values = [None, "5%", "ten", "10%", " 15% ", "Ten", "0.2", "1e1%", "%"]
    assert _apply(spark, values, RT.discount_value_percent) == [0.0, 0.05, 0.1, 0.1, 0.15, None, 0.2, 0.1, None]


def test_quantity(spark, ansi):
    values = ["3", " 3 ", "0", "+4", "-1", "two", "2.5", "1e2", "3 units", "99999999999", None]
    assert _apply(spark, values, RT.quantity_value) == [3, 3, 0, 4, -1, None, None, None, None, None, None]


def test_price(spark, ansi):
    values = ["12.345", "-4", "1,299.00", "$5.00", "99999999.995", "123456789.99", " 7.5 ", "N/A", "1e2", None]
    exp = [Decimal("12.35"), Decimal("-4.00"), None, None, None, None, Decimal("7.50"), None, Decimal("100.00"), None]
    assert _apply(spark, values, RT.unit_price_value) == exp


def test_points(spark, ansi):
    values = ["120 pts", "-50", "12.5", "1,200", "none", "99999999999", None, "007"]
    assert _apply(spark, values, RT.loyalty_points_value) == [120, 50, 125, 1200, None, None, None, 7]


def test_email(spark, ansi):
    values = ["a@example.com", "a..b@-.com", "A@EXAMPLE.COM", "a@example", "a b@example.com", "a@@b.com",
              "é@example.com", "a@example.com\n", "a@example.com\n\n", None]
    assert _apply(spark, values, is_valid_email) == [True, True, True, False, False, False, False, True, False, None]


def test_line_total(spark, ansi):
    df = spark.createDataFrame(
        [(2, Decimal("100.00"), 0.1), (0, Decimal("100.00"), 0.0), (2, None, 0.0), (2, Decimal("10.00"), 1.5)],
        "q int, p decimal(10,2), d double",
    )
    got = [r.t for r in df.select(RT.line_total(F.col("q"), F.col("p"), F.col("d")).alias("t")).collect()]
    assert got[0] == 180.0 and got[1] == 0.0 and got[2] is None and got[3] == -10.0


def test_csv_fields(spark):
    lines = ['a,"b,c",d', 'x,,""', "only", "1,2,3,4", '"a""b",2', '"open,1,2', "TRAILER,12"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    rows = df.select("i", count_fields(F.col("line")).alias("n"), parse_csv_lines(F.col("line"), ["a", "b", "c"]).alias("r")).orderBy("i").collect()
    assert [r.n for r in rows] == [3, 3, 1, 4, 2, 1, 2]
    assert tuple(rows[0].r) == ("a", "b,c", "d")
    assert tuple(rows[1].r) == ("x", None, None)
    assert tuple(rows[2].r) == ("only", None, None)
    assert tuple(rows[3].r) == ("1", "2", "3")
    assert tuple(rows[4].r) == ('a"b', "2", None)
