"""Gold reports over enriched sales: KPIs, trends, rankings and star schema.

Enriched sales carry one row per order_id (silver deduplicates orders and
silver customers are unique), so "distinct orders" is a plain count of
non-NULL ids; every report is then a single partial+final aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions import date_key, read_int
from refinery.operators.dedup import keep_latest
from refinery.operators.model import top_k_per_group
from refinery.plans.retail import discount_value
from refinery.session import stored_once


def _measures(with_avg: bool = True) -> list:
    m = [
        F.sum("total_amount").alias("revenue"),
        F.sum(read_int("quantity")).cast("bigint").alias("units"),
        F.count("order_id").cast("bigint").alias("orders"),
    ]
    if with_avg:
        m.append(F.avg("total_amount").alias("avg_order_value"))
    return m


def revenue_kpis(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, units, orders and average order value, overall or per ``by``."""
    if by:
        return enriched.groupBy(*by).agg(*_measures())
    return enriched.agg(*_measures())


def sales_trend(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Revenue, units and orders per calendar month (and optional extra keys)."""
    return enriched.groupBy("Year", "Month", *by).agg(*_measures(with_avg=False))


def share_of_month(df: DataFrame, by: str) -> DataFrame:
    """Orders and revenue per month and ``by``, with the share of the month's orders.

    The month totals come from a window over the already aggregated rows
    (one per month and value), so the window never sees order rows."""
    per = df.groupBy("Year", "Month", by).agg(
        F.count("order_id").cast("bigint").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    month = Window.partitionBy("Year", "Month")
    total = F.sum("orders").over(month)
    return per.withColumn("order_share", F.when(total > 0, F.col("orders") / total))


def customer_summary(enriched: DataFrame) -> DataFrame:
    """Per order customer_id: matched name, orders, revenue, first and last order day."""
    return enriched.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.count("order_id").cast("bigint").alias("orders"),
        F.sum("total_amount").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def top_products(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by revenue per category; NULL revenue last, ties to the smaller id."""
    per = (
        enriched.filter(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    ranked = top_k_per_group(per, ["category"], [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "revenue")


def monthly_active(enriched: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct ordering customer_id texts per month (exact, or HyperLogLog++)."""
    dated = enriched.filter(F.col("Year").isNotNull())
    if approximate:
        agg = F.approx_count_distinct("customer_id", rsd)
    else:
        agg = F.countDistinct("customer_id")
    return dated.groupBy("Year", "Month").agg(agg.cast("bigint").alias("customers"))


def value_quantiles(enriched: DataFrame, by: str = "category", accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of order totals per group (rank error <= n/accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    out = enriched.groupBy(by).agg(F.count("total_amount").cast("bigint").alias("n"), q.alias("_q"))
    return out.select(
        by, "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


# ---------------------------------------------------------------- star schema


def fact_orders(silver_ord: DataFrame) -> DataFrame:
    """Order-grain fact on natural keys."""
    return silver_ord.select(
        "order_id",
        date_key("order_date").alias("date_key"),
        "customer_id",
        "product_id",
        read_int("quantity").alias("quantity_value"),
        "unit_price",
        discount_value("discount").alias("discount_value"),
        "total_amount",
    )


def dim_product(silver_ord: DataFrame) -> DataFrame:
    """One row per product id; name and category taken together from one order row."""
    prods = silver_ord.filter(F.col("product_id").isNotNull()).select("product_id", "product_name", "category")
    return keep_latest(prods, ["product_id"], [])


def dim_date(silver_ord: DataFrame) -> DataFrame:
    """One row per order day present, with calendar attributes (Monday = 1)."""
    days = silver_ord.filter(F.col("order_date").isNotNull()).select("order_date").distinct()
    d = F.col("order_date")
    return days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).alias("Year"),
        F.month(d).alias("Month"),
        F.dayofmonth(d).alias("Day"),
        F.quarter(d).alias("Quarter"),
        (F.weekday(d) + 1).alias("day_of_week"),
    )


# ---------------------------------------------------------------- customer segments


def rfm_segments(enriched: DataFrame, matched_as: str, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5) per customer whose orders
    carry the flag ``matched_as``.

    Recency counts days from the customer's last order to the latest order day
    in the data; frequency is the number of orders; monetary the revenue.
    Quintile cut points come from ``percentile_approx`` as one row of twelve
    numbers (bounded whatever the data size), which is brought to the driver
    and turned into ``when`` expressions, so scoring needs no join."""
    per = enriched.filter(F.col(matched_as)).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count("order_id").cast("bigint").alias("frequency"),
        F.sum("total_amount").alias("monetary"),
    )
    # One row per customer is read three times from here on, the orders only once.
    per = stored_once(per, "segments")
    latest = per.agg(F.max("last_order_date").alias("d")).first()["d"]
    per = per.withColumn(
        "recency_days", F.datediff(F.lit(latest), F.col("last_order_date")) if latest else F.lit(None).cast("int")
    )
    qs = [0.2, 0.4, 0.6, 0.8]
    cuts = per.agg(
        *[F.percentile_approx(c, qs, accuracy).alias(c) for c in ("recency_days", "frequency", "monetary")]
    ).first()

    def score(c: str, higher_is_better: bool):
        bounds = cuts[c] or []
        s = F.lit(1)
        for b in bounds:
            s = s + F.when(F.col(c) > F.lit(b), 1).otherwise(0)
        s = F.when(F.col(c).isNull(), F.lit(None)).otherwise(s)
        return (s if higher_is_better else F.lit(6) - s).cast("int")

    scored = per.select(
        "customer_id", "last_order_date", "recency_days", "frequency", "monetary",
        score("recency_days", False).alias("r_score"),
        score("frequency", True).alias("f_score"),
        score("monetary", True).alias("m_score"),
    )
    return scored.withColumn("segment", F.concat_ws("", "r_score", "f_score", "m_score"))


# ---------------------------------------------------------------- discounts and returns

# Order statuses, trimmed and upper-cased, that take an order back.
RETURN_STATUSES = ("RETURNED", "CANCELLED")


def discount_impact(enriched: DataFrame, by: Sequence[str] = ("category",)) -> DataFrame:
    """Gross value (quantity x price), revenue after discount, and the discount given, per group."""
    gross = (read_int("quantity") * F.col("unit_price")).cast("double")
    rows = enriched.select(*by, gross.alias("_gross"), "total_amount")
    valued = rows.filter(F.col("total_amount").isNotNull())
    return valued.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("_gross").alias("gross_value"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.col("_gross") - F.col("total_amount")).alias("discount_given"),
    )


def return_rate(enriched: DataFrame, by: str = "product_id", statuses: Sequence[str] = RETURN_STATUSES) -> DataFrame:
    """Orders, returned or cancelled orders and their share, per group."""
    status = F.upper(F.trim(F.col("order_status")))
    back = F.count(F.when(status.isin(list(statuses)) & F.col("order_id").isNotNull(), 1)).cast("bigint")
    out = enriched.groupBy(by).agg(F.count("order_id").cast("bigint").alias("orders"), back.alias("returned"))
    return out.withColumn("return_rate", F.when(F.col("orders") > 0, F.col("returned") / F.col("orders")))


def settle_products(rows: DataFrame) -> DataFrame:
    """The most frequent ``product_name`` and ``category`` per ``product_id``.

    Names equal in lower case count as one, written in its most frequent
    spelling.  NULL and empty texts don't count, and ties go to the text that
    sorts first.  Copies are counted before the shuffle, so a product with very
    many rows stays cheap."""
    texts = F.array(*[
        F.struct(F.lit(kind).alias("kind"), text.alias("text"), F.nullif(F.col(kind), F.lit("")).alias("spelling"))
        for kind, text in (
            ("product_name", F.lower(F.nullif(F.col("product_name"), F.lit("")))),
            ("category", F.nullif(F.col("category"), F.lit(""))),
        )
    ])
    spellings = rows.select("product_id", F.explode(texts).alias("t")).groupBy("product_id", "t").agg(F.count(F.lit(1)).alias("n"))
    counted = spellings.groupBy("product_id", "t.kind", "t.text").agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), F.col("t.spelling").alias("spelling")))["spelling"].alias("spelling")
    )

    def top(kind: str):
        counts = (F.col("kind") == kind) & F.col("text").isNotNull()
        return F.min(F.when(counts, F.struct(-F.col("n"), "text", "spelling")))["spelling"].alias(kind)

    return counted.groupBy("product_id").agg(top("product_name"), top("category"))


def missing_days(files: DataFrame, feed: str, day: str) -> DataFrame:
    """Calendar days between a feed's first and last day on which it has no row.

    The window holds one row per feed and day, however many rows there are."""
    following = F.lead(day).over(Window.partitionBy(feed).orderBy(day))
    gaps = files.select(feed, day).distinct().withColumn("_next", following).filter(F.datediff("_next", day) > 1)
    return gaps.select(feed, F.explode(F.sequence(F.date_add(day, 1), F.date_sub("_next", 1))).alias("missing_date"))


def retention(orders: DataFrame, customer: str, day: str) -> DataFrame:
    """Per cohort (month of the first order) and later month: active customers and
    their share of the cohort."""
    months = orders.select(customer, F.trunc(day, "month").alias("_month")).distinct()
    per_customer = months.groupBy(customer).agg(F.min("_month").alias("cohort_month"), F.collect_set("_month").alias("_months"))
    active = per_customer.select("cohort_month", F.explode("_months").alias("_month"))
    since = F.months_between("_month", "cohort_month").cast("int")
    counted = active.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def cluster_sales(orders: DataFrame, clusters: DataFrame) -> DataFrame:
    """Orders and revenue per identity cluster, with the cluster's number of customers.

    Orders are added up per customer before the join, so a customer with very
    many orders is one row in it."""
    per_customer = orders.groupBy("customer_id").agg(F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue"))
    return per_customer.join(clusters, "customer_id", "left").groupBy("cluster_id").agg(
        F.max("cluster_size").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
