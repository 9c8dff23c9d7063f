"""Layer transforms of the retail pipeline (bronze -> silver -> gold).

Each function is a lazy DataFrame transform.  Step order is part of the
rules: orders are deduplicated before they are validated and customers keep
their latest row before e-mails are checked, so a bad surviving copy removes
its key even where an older copy was good.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions import (
    date_parts,
    digits_to_int,
    is_valid_email,
    parse_date,
    read_decimal,
    read_double,
    read_int,
    recode,
    replace_tokens,
    restrict_domain,
    standardize,
    trim_spaces,
)
from refinery.operators.dedup import dedup_by_key, keep_latest
from refinery.operators.model import enrich_left
from refinery.plans import rules as R

# ---------------------------------------------------------------- column rules


def order_date_value(c: Column | str) -> Column:
    """Order date parsed under the accepted formats (no trimming)."""
    return parse_date(c, R.DATE_FORMATS)


def customer_date_value(c: Column | str) -> Column:
    """Customer dates are trimmed of spaces before parsing."""
    return parse_date(trim_spaces(c), R.DATE_FORMATS)


def category_value(c: Column | str) -> Column:
    """Standard category: trimmed, upper-cased, synonyms mapped."""
    return standardize(c, R.CATEGORY_SYNONYMS)


def status_value(c: Column | str) -> Column:
    """ACTIVE, INACTIVE or UNKNOWN."""
    return restrict_domain(standardize(c), R.STATUS_VALUES, R.STATUS_DEFAULT)


def gender_value(c: Column | str) -> Column:
    """M, F or U."""
    return recode(standardize(c), R.GENDER_CODES, R.GENDER_DEFAULT)


def discount_text(c: Column | str) -> Column:
    """Repaired discount text (token table, exact match)."""
    return replace_tokens(c, R.DISCOUNT_TOKENS)


def discount_value(c: Column | str) -> Column:
    """Repaired discount read as a number; unreadable text gives NULL."""
    return read_double(discount_text(c))


def discount_value_percent(c: Column | str) -> Column:
    """Opt-in repair: any ``N%`` (after trimming spaces) reads as N/100."""
    t = F.col(c) if isinstance(c, str) else c
    repaired = replace_tokens(t, R.DISCOUNT_WORDS)
    pct = F.regexp_extract(trim_spaces(t), r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)%\z", 1)
    percent = F.when(trim_spaces(t).rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?%\z"), pct)
    return F.when(percent.isNotNull(), percent.try_cast("double") / F.lit(100.0)).otherwise(read_double(repaired))


def quantity_value(c: Column | str) -> Column:
    """Quantity as a 32-bit whole number, else NULL."""
    return read_int(c)


def unit_price_value(c: Column | str) -> Column:
    """Unit price as decimal(10,2), else NULL."""
    return read_decimal(c, 10, 2)


def loyalty_points_value(c: Column | str) -> Column:
    """Loyalty points from the digits of the text."""
    return digits_to_int(c)


def line_total(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x price x (1 - discount), unrounded; NULL when any factor is NULL.
    The integer-by-decimal product is exact; the discount factor is a double."""
    return (quantity * unit_price).cast("double") * (F.lit(1.0) - discount)


# ---------------------------------------------------------------- bronze


def stamp_ingest(df: DataFrame, at) -> DataFrame:
    """Append ``ingest_timestamp``, one value for every row of a load."""
    return df.withColumn("ingest_timestamp", F.lit(at).cast("timestamp"))


# ---------------------------------------------------------------- silver orders


def clean_orders(deduped: DataFrame) -> DataFrame:
    """Per-row cleaning of deduplicated orders, quantity filter included.

    Parsing, the quantity filter, the price cast and the recomputed total are
    one projection and one filter, fused into a single codegen stage."""
    cleaned = deduped.withColumns(
        {
            "order_date": order_date_value("order_date"),
            "category": category_value("category"),
            "discount": discount_text("discount"),
            "_qty": quantity_value("quantity"),
        }
    ).filter(F.col("_qty") >= 0)
    cleaned = cleaned.withColumn("unit_price", unit_price_value("unit_price"))
    cleaned = cleaned.withColumn(
        "total_amount", line_total(F.col("_qty"), F.col("unit_price"), read_double(F.col("discount")))
    )
    return cleaned.drop("_qty")


def silver_orders(raw: DataFrame, load_col: str = "received_at") -> DataFrame:
    """Raw orders -> one cleaned row per order_id.

    (1) one whole row per order_id (NULL ids one group); (2) date, category
    and discount text; (3) quantity must be a non-negative whole number;
    (4) price as decimal(10,2); (5) total recomputed."""
    base = raw.select(*R.ORDER_FIELDS, load_col)
    return clean_orders(dedup_by_key(base, ["order_id"])).select(*R.ORDER_FIELDS, load_col)


# ---------------------------------------------------------------- silver customers


def trim_customers(raw: DataFrame, load_col: str = "received_at", extra: tuple[str, ...] = ()) -> DataFrame:
    """Trim spaces off all 11 customer text fields."""
    return raw.select(*[trim_spaces(c).alias(c) for c in R.CUSTOMER_FIELDS], load_col, *extra)


def clean_customer_values(df: DataFrame) -> DataFrame:
    """Per-row standardisation of trimmed customer rows (no filtering)."""
    return df.withColumns(
        {
            "status": status_value("status"),
            "loyalty_points": loyalty_points_value("loyalty_points"),
            "email_valid": is_valid_email("email"),
            "date_of_birth": customer_date_value("date_of_birth"),
            "registration_date": customer_date_value("registration_date"),
            "gender": gender_value("gender"),
        }
    )


SILVER_CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "email", "phone", "gender", "city", "state", "loyalty_points",
    "status",
)


def finish_customers(latest: DataFrame, load_col: str = "received_at") -> DataFrame:
    """Latest trimmed rows -> silver customers: clean, then drop invalid e-mails."""
    cleaned = clean_customer_values(latest).filter(F.col("email_valid"))
    return cleaned.select(*SILVER_CUSTOMER_COLUMNS, load_col, "email_valid", "date_of_birth", "registration_date")


def silver_customers(raw: DataFrame, load_col: str = "received_at") -> DataFrame:
    """Raw customers -> one latest valid row per trimmed customer_id."""
    latest = keep_latest(trim_customers(raw, load_col), ["customer_id"], [load_col])
    return finish_customers(latest, load_col)


# ---------------------------------------------------------------- gold


def dim_customer(silver_cust: DataFrame) -> DataFrame:
    """The customer dimension's columns of silver customers."""
    return silver_cust.select(*R.DIM_CUSTOMER_COLUMNS)


ENRICHED_COLUMNS = (
    "order_id", "order_date", "customer_id", "customer_name", "product_id", "product_name", "category",
    "quantity", "unit_price", "discount", "total_amount", "city", "state", "gender", "loyalty_points",
    "Year", "Month", "Day",
)


def sales_enriched(
    silver_ord: DataFrame, silver_cust: DataFrame, trim_order_keys: bool = False, matched_as: str | None = None,
    split_null_keys: bool = False, hot_keys=None,
) -> DataFrame:
    """Every silver order with its customer's attributes and the date parts.

    The order's customer_id must equal a silver id exactly (opt-in: trimmed
    first); unmatched orders keep NULL attributes and still count."""
    orders = silver_ord
    if trim_order_keys:
        orders = orders.withColumn("customer_id", trim_spaces("customer_id"))
    joined = enrich_left(
        orders, silver_cust, "customer_id", list(R.CUSTOMER_ATTRS), matched_as=matched_as, split_null_keys=split_null_keys,
        hot_keys=hot_keys,
    )
    out = joined.withColumns(date_parts("order_date"))
    return out.select(*ENRICHED_COLUMNS, *([matched_as] if matched_as else []))


def sales_summary(enriched: DataFrame) -> DataFrame:
    """The 12-key, 8-measure sales aggregate.

    Enriched sales hold one row per order_id, so the distinct order count is
    the count of non-NULL ids; that keeps the aggregate to one shuffle with
    map-side partial aggregation instead of the two a distinct count needs."""
    qty = read_int("quantity").cast("double")
    return enriched.groupBy(*R.SUMMARY_KEYS).agg(
        F.sum("total_amount").alias("Total_revenue"),
        F.sum(qty).alias("Total_quantity"),
        F.count("order_id").cast("bigint").alias("Total_orders"),
        F.avg("total_amount").alias("Avg_revenue"),
        F.avg(qty).alias("Avg_quantity"),
        F.avg(F.col("loyalty_points").cast("double")).alias("Avg_loyalty_points"),
        F.min("unit_price").alias("Min_price"),
        F.max("unit_price").alias("Max_price"),
    )
