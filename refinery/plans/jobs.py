"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``shop_orders``, ``shop_customers``, ``extract_lines`` as Parquet)
and returns a DataFrame.  Jobs that publish a table write it through a
:class:`~refinery.sources.tables.TableStore` and return the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions import is_valid_email, trim_spaces
from refinery.functions.dates import date_parts
from refinery.operators.classify import train_naive_bayes
from refinery.operators.dedup import dedup_by_key, keep_latest, label_survivors
from refinery.operators.history import change_history
from refinery.operators.identity import cluster_sizes, connected_components
from refinery.operators.model import find_hot_keys
from refinery.operators.outliers import group_outliers
from refinery.operators.profile import key_profile, null_profile, value_counts
from refinery.plans import reports
from refinery.plans.pipeline import HOT_KEY_SHARE, build_star_schema
from refinery.plans import retail as RT
from refinery.plans import rules as R
from refinery.session import stored_once
from refinery.sources.csv import RECORD_LINE, count_fields
from refinery.sources.tables import TableStore

_STORES: dict[tuple[str, str], TableStore] = {}


def default_store(spark: SparkSession, purpose: str = "jobs", data_dir: str | None = None) -> TableStore:
    """One table store per Spark application and purpose, under the shared folder.

    Jobs that rebuild several layers at once (the full refresh, the
    reconciliation) use a purpose of their own, so no two jobs replace the
    same table and a frame returned by one job stays readable; each input
    folder gets its own store for the same reason."""
    key = (spark.sparkContext.applicationId, purpose, data_dir or "")
    if key not in _STORES:
        _STORES[key] = TableStore.fresh(spark)
    return _STORES[key]


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``.

    Arrival times are read as session-zone timestamps, the type every layer
    and the load stamps use."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if "received_at" in df.columns:
        df = df.withColumn("received_at", F.col("received_at").cast("timestamp"))
    return df


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order records as delivered, one row per record."""
    return read_input(spark, data_dir, "shop_orders")


def shop_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customer records as delivered, one row per record."""
    return read_input(spark, data_dir, "shop_customers")


def extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files as one row per text line."""
    return read_input(spark, data_dir, "extract_lines")


# ---------------------------------------------------------------- per-value rules


def _distinct_values(df: DataFrame, column: str, raw_name: str) -> DataFrame:
    return df.select(F.col(column).alias(raw_name)).distinct()


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw order date text with its parsed day and date parts."""
    d = _distinct_values(shop_orders(spark, data_dir), "order_date", "raw_order_date")
    parsed = d.withColumn("order_date", RT.order_date_value("raw_order_date"))
    return parsed.select(
        "raw_order_date", "order_date", F.year("order_date").alias("Year"),
        F.month("order_date").alias("Month"), F.dayofmonth("order_date").alias("Day"),
    )


def parse_customer_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw birth or registration date text with its parsed day."""
    c = shop_customers(spark, data_dir)
    texts = c.select(F.col("date_of_birth").alias("raw_date")).union(c.select(F.col("registration_date").alias("raw_date")))
    return texts.distinct().select("raw_date", RT.customer_date_value("raw_date").alias("date"))


def standardize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw category with its standard name (trimmed, upper-cased, synonyms mapped)."""
    d = _distinct_values(shop_orders(spark, data_dir), "category", "raw_category")
    return d.select("raw_category", RT.category_value("raw_category").alias("category"))


def standardize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw account status as ACTIVE, INACTIVE or UNKNOWN."""
    d = _distinct_values(shop_customers(spark, data_dir), "status", "raw_status")
    return d.select("raw_status", RT.status_value("raw_status").alias("status"))


def recode_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw gender recoded to M, F or U."""
    d = _distinct_values(shop_customers(spark, data_dir), "gender", "raw_gender")
    return d.select("raw_gender", RT.gender_value("raw_gender").alias("gender"))


def repair_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw discount with its repaired text and numeric value."""
    d = _distinct_values(shop_orders(spark, data_dir), "discount", "raw_discount")
    return d.select(
        "raw_discount", RT.discount_text("raw_discount").alias("discount"),
        RT.discount_value("raw_discount").alias("discount_value"),
    )


def repair_discount_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw discount read with any N% as N/100 (opt-in repair)."""
    d = _distinct_values(shop_orders(spark, data_dir), "discount", "raw_discount")
    return d.select("raw_discount", RT.discount_value_percent("raw_discount").alias("discount_value"))


def price_to_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw unit price as decimal(10,2), NULL where it does not read."""
    d = _distinct_values(shop_orders(spark, data_dir), "unit_price", "raw_unit_price")
    return d.select("raw_unit_price", RT.unit_price_value("raw_unit_price").alias("unit_price"))


def clean_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw points text as an integer built from its digits."""
    d = _distinct_values(shop_customers(spark, data_dir), "loyalty_points", "raw_loyalty_points")
    return d.select("raw_loyalty_points", RT.loyalty_points_value("raw_loyalty_points").alias("loyalty_points"))


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw e-mail, trimmed, with its validity flag."""
    d = _distinct_values(shop_customers(spark, data_dir), "email", "raw_email")
    email = trim_spaces("raw_email")
    return d.select("raw_email", email.alias("email"), is_valid_email(email).alias("email_valid"))


# ---------------------------------------------------------------- per-row rules


def trim_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer record with spaces trimmed off all text fields."""
    return RT.trim_customers(shop_customers(spark, data_dir))


def quantity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records whose quantity is a non-negative whole number, with its value."""
    o = shop_orders(spark, data_dir).select("order_id", "quantity", RT.quantity_value("quantity").alias("quantity_value"))
    return o.filter(F.col("quantity_value") >= 0)


def order_line_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order record's total recomputed from quantity, price and discount."""
    o = shop_orders(spark, data_dir).select(
        "order_id",
        RT.quantity_value("quantity").alias("quantity_value"),
        RT.unit_price_value("unit_price").alias("unit_price"),
        RT.discount_value("discount").alias("discount_value"),
    )
    return o.withColumn("total_amount", RT.line_total(F.col("quantity_value"), F.col("unit_price"), F.col("discount_value")))


def dedup_orders_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole raw order record per order_id (NULL ids collapse into one)."""
    return dedup_by_key(shop_orders(spark, data_dir).select(*R.ORDER_FIELDS), ["order_id"])


def latest_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently received trimmed record per customer id, before validation."""
    return keep_latest(RT.trim_customers(shop_customers(spark, data_dir)), ["customer_id"], ["received_at"])


# ---------------------------------------------------------------- profiles


def category_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw category spelling with its row count, to reveal variants."""
    return value_counts(shop_orders(spark, data_dir), "category", "rows").select("category", F.col("rows").cast("bigint"))


def order_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order key counts before and after deduplication."""
    return key_profile(shop_orders(spark, data_dir), "order_id")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, blank, placeholder and distinct counts of every raw text column."""
    o = null_profile(shop_orders(spark, data_dir), "shop_orders", R.ORDER_FIELDS)
    c = null_profile(shop_customers(spark, data_dir), "shop_customers", R.CUSTOMER_FIELDS)
    return o.unionByName(c)


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids delivered under more than one product name."""
    o = shop_orders(spark, data_dir).filter(F.col("product_id").isNotNull())
    out = o.groupBy("product_id").agg(
        F.countDistinct("product_name").cast("bigint").alias("names"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return out.filter(F.col("names") > 1)


# ---------------------------------------------------------------- landed CSV lines


def _entity(file_name) -> F.Column:
    return F.when(file_name.contains("/orders_"), F.lit("orders")).when(
        file_name.contains("/customers_"), F.lit("customers")
    )


def _expected_fields(file_name) -> F.Column:
    return F.when(file_name.contains("/orders_"), F.lit(len(R.ORDER_FIELDS))).when(
        file_name.contains("/customers_"), F.lit(len(R.CUSTOMER_FIELDS))
    )


def _record_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & F.col("line").rlike(RECORD_LINE))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records a CSV load yields per landed file (all lines but the header and blank lines)."""
    lines = extract_lines(spark, data_dir)
    per_file = lines.groupBy("file_name").agg(
        F.count(F.when((F.col("line_no") > 1) & F.col("line").rlike(RECORD_LINE), 1)).cast("bigint").alias("records")
    )
    return per_file.select("file_name", _entity(F.col("file_name")).alias("entity"), "records")


def csv_malformed_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Record lines whose field count differs from the file's schema, kept in a quarantine table."""
    lines = _record_lines(extract_lines(spark, data_dir))
    counted = lines.select(
        "file_name", F.col("line_no").cast("int"), count_fields(F.col("line")).alias("fields"),
        _expected_fields(F.col("file_name")).cast("int").alias("expected"),
    )
    bad = counted.filter(F.col("expected").isNotNull() & (F.col("fields") != F.col("expected")))
    return (store or default_store(spark, data_dir=data_dir)).replace(bad, "bronze", "quarantine_csv_lines")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line 1 of each file against the expected column names, by position, ignoring case and spaces."""
    lines = extract_lines(spark, data_dir)
    header = lines.filter(F.col("line_no") == 1).select("file_name", F.col("line").alias("header"))
    names = F.transform(F.split(F.col("header"), ",", -1), lambda x: F.lower(F.trim(x)))
    orders = F.array(*[F.lit(c) for c in R.ORDER_FIELDS])
    customers = F.array(*[F.lit(c) for c in R.CUSTOMER_FIELDS])
    fn = F.col("file_name")
    matches = (
        F.when(fn.contains("/orders_"), names == orders)
        .when(fn.contains("/customers_"), names == customers)
        .otherwise(F.lit(False))
    )
    return header.select("file_name", "header", F.coalesce(matches, F.lit(False)).alias("header_matches"))


# ---------------------------------------------------------------- silver


def silver_orders_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders computed from the raw table (not stored)."""
    return RT.silver_orders(shop_orders(spark, data_dir))


def silver_customers_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers computed from the raw table (not stored)."""
    return RT.silver_customers(shop_customers(spark, data_dir))


def silver_orders_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean raw orders into one row per order_id and replace table silver_orders."""
    return (store or default_store(spark, data_dir=data_dir)).replace(silver_orders_frame(spark, data_dir), "silver", "silver_orders")


def silver_customers_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean raw customers into one latest valid row per id and replace table silver_customers."""
    return (store or default_store(spark, data_dir=data_dir)).replace(silver_customers_frame(spark, data_dir), "silver", "silver_customers")


def silver_orders_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every raw order row silver drops, with the reason (duplicate or bad_quantity)."""
    base = shop_orders(spark, data_dir).select(*R.ORDER_FIELDS, "received_at", "extract_file")
    labeled = label_survivors(base, ["order_id"], hot_keys=find_hot_keys(base, "order_id", HOT_KEY_SHARE))
    bad_qty = ~F.coalesce(RT.quantity_value("quantity") >= 0, F.lit(False))
    reason = F.when(~F.col("is_kept"), F.lit("duplicate")).when(bad_qty, F.lit("bad_quantity"))
    out = labeled.select("order_id", "extract_file", "received_at", "quantity", reason.alias("reason"))
    return (store or default_store(spark, data_dir=data_dir)).replace(out.filter(F.col("reason").isNotNull()), "silver", "quarantine_orders")


def silver_customers_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every raw customer row silver drops, with the reason (superseded or invalid_email)."""
    trimmed = RT.trim_customers(shop_customers(spark, data_dir), extra=("extract_file",))
    hot = find_hot_keys(trimmed, "customer_id", HOT_KEY_SHARE)
    labeled = label_survivors(trimmed, ["customer_id"], ["received_at"], largest=True, hot_keys=hot)
    bad_email = ~F.coalesce(is_valid_email("email"), F.lit(False))
    reason = F.when(~F.col("is_kept"), F.lit("superseded")).when(bad_email, F.lit("invalid_email"))
    out = labeled.select("customer_id", "extract_file", "received_at", "email", reason.alias("reason"))
    return (store or default_store(spark, data_dir=data_dir)).replace(out.filter(F.col("reason").isNotNull()), "silver", "quarantine_customers")


def silver_orders_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through the silver order steps and the NULLs cleaning leaves."""
    base = shop_orders(spark, data_dir).select(*R.ORDER_FIELDS, "received_at")
    deduped = dedup_by_key(base, ["order_id"], count_as="_rows")
    kept = F.coalesce(RT.quantity_value("quantity") >= 0, F.lit(False))
    price = RT.unit_price_value("unit_price")
    total = RT.line_total(RT.quantity_value("quantity"), price, RT.discount_value("discount"))

    def kept_null(c):
        return F.count(F.when(kept & c.isNull(), 1)).cast("bigint")

    return deduped.agg(
        F.sum("_rows").cast("bigint").alias("input_rows"),
        F.count(F.lit(1)).cast("bigint").alias("deduplicated_rows"),
        F.count(F.when(kept, 1)).cast("bigint").alias("kept_rows"),
        kept_null(RT.order_date_value("order_date")).alias("null_date_rows"),
        kept_null(RT.category_value("category")).alias("null_category_rows"),
        kept_null(price).alias("null_price_rows"),
        kept_null(total).alias("null_total_rows"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "input_rows", "deduplicated_rows", "kept_rows", "null_date_rows", "null_category_rows",
            "null_price_rows", "null_total_rows")]
    )


# ---------------------------------------------------------------- gold


def stored_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Silver orders and customers, each computed once and written to a folder of this call."""
    return stored_once(silver_orders_frame(spark, data_dir), "silver-orders"), stored_once(silver_customers_frame(spark, data_dir), "silver-customers")


def enriched_frame(spark: SparkSession, data_dir: str, trim_order_keys: bool = False, matched_as: str | None = None) -> DataFrame:
    """Silver orders joined to silver customers with date parts.

    Both sides are stored first, so orders without a customer id bypass the
    join and those of very frequent ids are spread over all tasks."""
    orders, customers = stored_silver(spark, data_dir)
    if trim_order_keys:
        orders = orders.withColumn("customer_id", trim_spaces("customer_id"))
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    return RT.sales_enriched(orders, customers, matched_as=matched_as, split_null_keys=True, hot_keys=hot)


def dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders with date parts, for reports that use no customer attribute."""
    return silver_orders_frame(spark, data_dir).withColumns(date_parts("order_date"))


def gold_dim_customer_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customer dimension from silver customers; replaces table gold_dim_customer."""
    return (store or default_store(spark, data_dir=data_dir)).replace(RT.dim_customer(silver_customers_frame(spark, data_dir)), "gold", "gold_dim_customer")


def sales_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver order with its customer's attributes and the order date's parts."""
    return enriched_frame(spark, data_dir)


def enrich_orders_trimmed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales enrichment with the order's customer id trimmed before matching (opt-in)."""
    return enriched_frame(spark, data_dir, trim_order_keys=True)


def gold_sales_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Aggregate enriched sales and replace table gold_fact_Sales."""
    return (store or default_store(spark, data_dir=data_dir)).replace(RT.sales_summary(enriched_frame(spark, data_dir)), "gold", "gold_fact_Sales")


def revenue_kpis_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, orders and average order value over all silver orders."""
    return reports.revenue_kpis(dated_orders(spark, data_dir))


def revenue_kpis_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs per standard category."""
    return reports.revenue_kpis(dated_orders(spark, data_dir), ["category"])


def revenue_kpis_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs per customer state; unmatched orders form the NULL group."""
    return reports.revenue_kpis(enriched_frame(spark, data_dir), ["state"])


def revenue_kpis_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales KPIs per product id."""
    return reports.revenue_kpis(dated_orders(spark, data_dir), ["product_id"])


def sales_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and orders per calendar month of the order date."""
    return reports.sales_trend(dated_orders(spark, data_dir))


def sales_trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and orders per standard category."""
    return reports.sales_trend(dated_orders(spark, data_dir), ["category"])


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customer ids per month."""
    return reports.monthly_active(dated_orders(spark, data_dir))


def monthly_active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering customer ids per month, estimated with HyperLogLog++ (1% relative error)."""
    return reports.monthly_active(dated_orders(spark, data_dir), approximate=True)


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and first and last order day per order customer id."""
    return reports.customer_summary(enriched_frame(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five products by revenue within each category."""
    return reports.top_products(dated_orders(spark, data_dir), 5)


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile order totals per category."""
    return reports.value_quantiles(dated_orders(spark, data_dir))


def orphans(enriched_with_flag: DataFrame, silver_cust: DataFrame) -> DataFrame:
    """Enriched orders that matched no customer, with null_key / near_match / missing."""
    lost = enriched_with_flag.filter(~F.col("_matched"))
    ids = silver_cust.select(F.col("customer_id").alias("_silver_id"), F.lit(True).alias("_near"))
    probe = lost.join(ids, F.upper(trim_spaces(lost["customer_id"])) == ids["_silver_id"], "left")
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_key"))
        .when(F.col("_near"), F.lit("near_match"))
        .otherwise(F.lit("missing"))
    )
    return probe.select("order_id", "customer_id", "total_amount", reason.alias("reason"))


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders that matched no silver customer, with the reason."""
    orders, customers = stored_silver(spark, data_dir)
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    enriched = RT.sales_enriched(orders, customers, matched_as="_matched", split_null_keys=True, hot_keys=hot)
    return orphans(enriched, customers)


def reconcile(silver: DataFrame, gold: DataFrame, orphan_rows: DataFrame) -> DataFrame:
    """One row comparing silver revenue and orders with the gold summary.

    The three one-row aggregates are stacked and folded into one row, so no
    join is needed."""
    parts = [
        silver.agg(F.count(F.lit(1)).alias("silver_rows"), F.sum("total_amount").alias("silver_revenue")),
        gold.agg(
            F.count(F.lit(1)).alias("gold_rows"), F.sum("Total_orders").alias("gold_orders"),
            F.sum("Total_revenue").alias("gold_revenue"),
        ),
        orphan_rows.agg(F.sum("total_amount").alias("orphan_revenue")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.agg(
        F.coalesce(F.max("silver_rows"), F.lit(0)).cast("bigint").alias("silver_rows"),
        F.max("silver_revenue").cast("double").alias("silver_revenue"),
        F.coalesce(F.max("gold_rows"), F.lit(0)).cast("bigint").alias("gold_rows"),
        F.coalesce(F.max("gold_orders"), F.lit(0)).cast("bigint").alias("gold_orders"),
        F.max("gold_revenue").cast("double").alias("gold_revenue"),
        F.max("orphan_revenue").cast("double").alias("orphan_revenue"),
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build silver and gold as stored tables, then reconcile the stored tables.

    Reading the layers back means the silver deduplication runs once, and the
    check covers what was actually published."""
    store = store or default_store(spark, "reconciliation", data_dir)
    silver = store.replace(silver_orders_frame(spark, data_dir), "silver", "silver_orders")
    cust = store.replace(silver_customers_frame(spark, data_dir), "silver", "silver_customers")
    hot = find_hot_keys(silver, "customer_id", HOT_KEY_SHARE)
    enriched = RT.sales_enriched(silver, cust, matched_as="_matched", split_null_keys=True, hot_keys=hot)
    gold = store.replace(RT.sales_summary(enriched.drop("_matched")), "gold", "gold_fact_Sales")
    return reconcile(silver, gold, orphans(enriched, cust))


def star_fact_orders(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Order-grain fact on natural keys, published with its product, date and
    customer dimensions (tables fact_orders, dim_product, dim_date, gold_dim_customer
    of a star-schema store); returns the fact."""
    store = store or default_store(spark, "star_schema", data_dir)
    tables = build_star_schema(*stored_silver(spark, data_dir), store)
    return tables["fact_orders"]


def star_dim_product(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Product dimension, one row per product id; replaces table dim_product."""
    return (store or default_store(spark, data_dir=data_dir)).replace(reports.dim_product(silver_orders_frame(spark, data_dir)), "gold", "dim_product")


def star_dim_date(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Date dimension, one row per order day; replaces table dim_date."""
    return (store or default_store(spark, data_dir=data_dir)).replace(reports.dim_date(silver_orders_frame(spark, data_dir)), "gold", "dim_date")


# ---------------------------------------------------------------- identity, history, classification

# Phone digit strings shorter than this are too ambiguous to link customers.
MIN_PHONE_DIGITS = 7


def identity_clusters(silver_cust: DataFrame) -> DataFrame:
    """Customers linked by a shared lower-cased e-mail or phone digit string, chained transitively."""
    cust = silver_cust.filter(F.col("customer_id").isNotNull())
    nodes = cust.select(F.col("customer_id").alias("node"))
    digits = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    emails = cust.select(F.col("customer_id").alias("node"), F.concat(F.lit("e:"), F.lower("email")).alias("token"))
    phones = cust.filter(F.length(digits) >= MIN_PHONE_DIGITS).select(
        F.col("customer_id").alias("node"), F.concat(F.lit("p:"), digits).alias("token")
    )
    labels = connected_components(nodes, emails.unionByName(phones))
    return cluster_sizes(labels).select(
        F.col("node").alias("customer_id"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers grouped into identity clusters by shared e-mail or phone."""
    return identity_clusters(silver_customers_frame(spark, data_dir))


HISTORY_ATTRS = ("customer_name", "email", "city", "state", "loyalty_points", "status")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Versioned customer attributes from every valid delivered row."""
    rows = RT.clean_customer_values(RT.trim_customers(raw_customers))
    rows = rows.filter(F.col("email_valid") & F.col("customer_id").isNotNull())
    return change_history(rows, "customer_id", "received_at", list(HISTORY_ATTRS))


def dim_customer_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Customer dimension with one version per change, written as table dim_customer_history."""
    return (store or default_store(spark, data_dir=data_dir)).replace(customer_history(shop_customers(spark, data_dir)), "gold", "dim_customer_history")


def predict_categories(enriched: DataFrame) -> DataFrame:
    """Train on orders with a standard category and predict one for the others from the product name."""
    labels = list(R.KNOWN_CATEGORIES)
    model = train_naive_bayes(enriched, "product_name", "category", labels)
    unknown = enriched.filter(
        F.col("product_name").isNotNull() & (F.col("category").isNull() | ~F.col("category").isin(labels))
    ).select("order_id", "product_name")
    return model.predict(unknown, "product_name", "predicted_category")


def category_from_product_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted standard category for orders whose category is missing or unknown."""
    orders = silver_orders_frame(spark, data_dir).select("order_id", "product_name", "category")
    return predict_categories(stored_once(orders, "named-orders"))


# ---------------------------------------------------------------- delivery and status reports

# An order row counts as late when its file arrives more than this many days after the order day.
LATE_AFTER_DAYS = 7


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per month and standardised order status (trimmed, upper-cased)."""
    silver = silver_orders_frame(spark, data_dir)
    status = F.upper(trim_spaces("order_status"))
    dated = silver.select(
        F.year("order_date").alias("Year"), F.month("order_date").alias("Month"),
        status.alias("order_status"), "order_id", "total_amount",
    )
    return dated.groupBy("Year", "Month", "order_status").agg(
        F.count("order_id").cast("bigint").alias("orders"), F.sum("total_amount").alias("revenue")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered order file: rows, rows with a readable order day, and rows arriving late."""
    raw = shop_orders(spark, data_dir)
    day = RT.order_date_value("order_date")
    lag_days = F.datediff(F.to_date("received_at"), day)
    per_file = raw.groupBy("extract_file").agg(
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(day).cast("bigint").alias("dated_rows"),
        F.count(F.when(lag_days > LATE_AFTER_DAYS, 1)).cast("bigint").alias("late_rows"),
    )
    return per_file.withColumn(
        "late_share", F.when(F.col("dated_rows") > 0, F.col("late_rows") / F.col("dated_rows"))
    )


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, orders and average order value per store location and month."""
    silver = silver_orders_frame(spark, data_dir)
    dated = silver.withColumns({"Year": F.year("order_date"), "Month": F.month("order_date")})
    return reports.revenue_kpis(dated, ["store_location", "Year", "Month"])


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per month and payment method (trimmed, upper-cased), with
    each method's share of the month's orders."""
    return reports.share_of_month(
        silver_orders_frame(spark, data_dir).withColumns(
            {"Year": F.year("order_date"), "Month": F.month("order_date"), "payment_method": F.upper(trim_spaces("payment_method"))}
        ),
        "payment_method",
    )


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per matched customer, for segmentation."""
    return reports.rfm_segments(enriched_frame(spark, data_dir, matched_as="_matched"), "_matched")


def discount_impact_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross value, revenue and discount given per standard category, over orders with a total."""
    return reports.discount_impact(dated_orders(spark, data_dir), ["category"])


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, returned or cancelled orders and the return rate per product id."""
    silver = silver_orders_frame(spark, data_dir)
    return reports.return_rate(silver, "product_id")


# ---------------------------------------------------------------- settled products, feeds, cohorts, identities


def order_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders delivered in differing versions, and how far their total depends on the
    version that deduplication keeps.

    Equal records are one version.  ``rejected_versions`` are those without a valid
    quantity, which would remove the order from silver."""
    versions = shop_orders(spark, data_dir).select(*R.ORDER_FIELDS).distinct()
    quantity = RT.quantity_value("quantity")
    valid = F.coalesce(quantity >= 0, F.lit(False))
    total = F.when(valid, RT.line_total(quantity, RT.unit_price_value("unit_price"), RT.discount_value("discount")))
    return versions.select("order_id", valid.alias("valid"), total.alias("total")).groupBy("order_id").agg(
        F.count("*").alias("versions"), F.count_if(~F.col("valid")).alias("rejected_versions"),
        F.min("total").alias("min_total"), F.max("total").alias("max_total"),
    ).filter("versions > 1")


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows whose unit price reads as valid but lies far from the product's usual
    price, such as a shifted decimal."""
    raw = shop_orders(spark, data_dir).select("order_id", "product_id", "extract_file", RT.unit_price_value("unit_price").alias("unit_price"))
    return group_outliers(raw, "product_id", "unit_price", median_as="median_price").select(*raw.columns, "median_price")


def product_dimension_resolved(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One settled name and category per product id; replaces table dim_product_resolved."""
    raw = shop_orders(spark, data_dir).filter(F.col("product_id").isNotNull())
    settled = reports.settle_products(
        raw.select("product_id", trim_spaces("product_name").alias("product_name"), RT.category_value("category").alias("category"))
    )
    return (store or default_store(spark, data_dir=data_dir)).replace(settled, "gold", "dim_product_resolved")


def feed_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days without an order file between a feed's first and last delivery."""
    names = shop_orders(spark, data_dir).select("extract_file").distinct()
    name = r"\A(feed[0-9]{3})/orders_([0-9]{8})\.csv\z"
    day = F.try_to_timestamp(F.regexp_extract("extract_file", name, 2), F.lit("yyyyMMdd")).cast("date")
    files = names.filter(F.col("extract_file").rlike(name)).select(F.regexp_extract("extract_file", name, 1).alias("feed"), day.alias("day"))
    return reports.missing_days(files.filter(F.col("day").isNotNull()), "feed", "day")


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    raw = shop_orders(spark, data_dir).filter(F.col("customer_id").isNotNull() & (RT.quantity_value("quantity") >= 0))
    dated = raw.select("customer_id", RT.order_date_value("order_date").alias("order_date"))
    return reports.retention(dated.filter(F.col("order_date").isNotNull()), "customer_id", "order_date")


def orders_by_identity_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue per identity cluster; orders without a customer form the NULL group."""
    orders, customers = stored_silver(spark, data_dir)
    return reports.cluster_sales(orders, identity_clusters(customers))
