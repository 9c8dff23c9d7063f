"""Jobs that publish sales figures: checked releases, subtotals for BI tools, figures as
once reported, and active customers of any period.  Each takes a SparkSession and the
folder of input tables, as the jobs in :mod:`refinery.plans.jobs`."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions import read_int
from refinery.operators.cube import cube_with_distinct
from refinery.operators.model import enrich_left, find_hot_keys
from refinery.operators.summaries import daily_summaries, distinct_by_period
from refinery.plans import jobs
from refinery.plans import retail as RT
from refinery.plans import rules as R
from refinery.plans.pipeline import HOT_KEY_SHARE
from refinery.sources.releases import ReleasedTables
from refinery.sources.tables import TableStore

RELEASED = ("silver_orders", "silver_customers", "gold_dim_customer", "gold_fact_Sales")
CUBE_DIMENSIONS = ("order_month", "category", "state", "store_location")


def active_customers_by_period(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Approximate distinct ordering customers of every month, quarter, year and run of 30
    days, answered from the table daily_customers, which this job replaces."""
    store = store or jobs.default_store(spark, "active_customers", data_dir)
    orders = jobs.shop_orders(spark, data_dir).where(RT.quantity_value("quantity") >= 0)
    daily = daily_summaries(orders.select("customer_id", RT.order_date_value("order_date").alias("day")), "day", "customer_id")
    return distinct_by_period(store.replace(daily, "gold", "daily_customers"), "customers")


def sales_cube(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Revenue, units, orders and distinct customers for every set of month, category, state
    and store; replaces table sales_cube."""
    orders, customers = jobs.stored_silver(spark, data_dir)
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    sales = enrich_left(orders, customers, "customer_id", ["state"], split_null_keys=True, hot_keys=hot).select(
        F.trunc("order_date", "month").alias("order_month"), "category", "state", "store_location", "customer_id",
        F.col("total_amount").alias("revenue"), read_int("quantity").cast("long").alias("units"),
        F.col("order_id").isNotNull().cast("long").alias("orders"),
    )
    cube = cube_with_distinct(sales, CUBE_DIMENSIONS, ["revenue", "units", "orders"], "customer_id", "customers")
    return (store or jobs.default_store(spark, "sales_cube", data_dir)).replace(cube, "gold", "sales_cube")


def restated_revenue(raw: DataFrame, report_months: list[dt.date]) -> DataFrame:
    """Orders and revenue per order month, as known at the end of each report month.

    An order's last delivery of a month adds to the totals from that month on and takes
    back what the order's delivery before it had added, so each delivery is counted twice
    at most, however many months follow.  Amounts are summed as decimals with eight places,
    which makes additions and withdrawals cancel out exactly."""
    newest = [F.desc("received_at"), *(F.asc_nulls_last(c) for c in R.ORDER_FIELDS)]
    delivered = raw.where("order_id IS NOT NULL").select(*R.ORDER_FIELDS, "received_at", F.trunc("received_at", "month").alias("report_month"))
    last = delivered.withColumn("_pick", F.row_number().over(Window.partitionBy("order_id", "report_month").orderBy(*newest))).where("_pick = 1")
    quantity = RT.quantity_value("quantity")
    amount = RT.line_total(quantity, RT.unit_price_value("unit_price"), RT.discount_value("discount"))
    known = last.select(
        "report_month", F.lead("report_month").over(Window.partitionBy("order_id").orderBy("report_month")).alias("replaced"),
        F.when(quantity >= 0, F.trunc(RT.order_date_value("order_date"), "month")).alias("order_month"),
        F.coalesce(amount.try_cast("decimal(38,8)"), F.lit(0).cast("decimal(38,8)")).alias("amount"),
    ).where("order_month IS NOT NULL")
    entry = lambda month, n, amount: F.struct(F.col(month).alias("since"), F.lit(n).alias("n"), amount.alias("amount"))
    added, withdrawn = entry("report_month", 1, F.col("amount")), entry("replaced", -1, -F.col("amount"))
    steps = known.select("order_month", F.inline(F.array(added, withdrawn))).where("since IS NOT NULL")
    steps = steps.groupBy("order_month", "since").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    by_month = Window.partitionBy("order_month")
    so_far, until = by_month.orderBy("since"), F.col("until")
    months = F.array(*map(F.lit, report_months)).cast("array<date>")
    totals = steps.select(
        "order_month", F.sum("n").over(so_far).alias("orders"), F.sum("amount").over(so_far).alias("revenue"), "since",
        F.lead("since").over(so_far).alias("until"),
    )
    monthly = totals.select("*", F.explode(F.filter(months, lambda m: (m >= F.col("since")) & (until.isNull() | (m < until)))).alias("report_month"))
    before = F.lag("revenue", 1, 0).over(by_month.orderBy("report_month"))
    return monthly.select(
        "order_month", "report_month", "orders", F.col("revenue").cast("double").alias("revenue"), (F.col("revenue") - before).cast("double").alias("change"),
    ).where("orders > 0")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and changed deliveries restate each order month's revenue, report by report."""
    raw = jobs.shop_orders(spark, data_dir)
    months = raw.where("order_id IS NOT NULL").select(F.trunc("received_at", "month").alias("m")).distinct().collect()
    return restated_revenue(raw, sorted(r.m for r in months))


def repeated_keys(df: DataFrame, key: str) -> int:
    """Values of ``key``, NULL among them, that more than one row holds."""
    return df.groupBy(key).count().where("count > 1").count()


def differing_totals(gold: DataFrame, orders: DataFrame) -> int:
    """How many of revenue and order count differ between the sales summary and its orders."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    told = gold.agg(total("Total_revenue"), total("Total_orders")).first()
    held = orders.agg(total("total_amount"), F.count("order_id")).first()
    return int(abs(told[0] - held[0]) > 1e-9 * max(abs(told[0]), abs(held[0]))) + int(told[1] != held[1])


def release_checked(orders: DataFrame, customers: DataFrame, tables: ReleasedTables) -> DataFrame:
    """Write both silver tables and the gold tables made from them, and release all four if
    every check passes; otherwise readers keep the tables they have."""
    version = tables.new_version()
    orders, customers = tables.write(orders, "silver_orders", version), tables.write(customers, "silver_customers", version)
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    dim = tables.write(RT.dim_customer(customers), "gold_dim_customer", version)
    sales = RT.sales_summary(RT.sales_enriched(orders, customers, split_null_keys=True, hot_keys=hot))
    gold = tables.write(sales, "gold_fact_Sales", version)
    violations = [repeated_keys(orders, "order_id"), repeated_keys(customers, "customer_id"), repeated_keys(dim, "customer_id"), differing_totals(gold, orders)]
    passed = not any(violations)
    if passed:
        tables.release(version)
    report = [(name, df.count(), found, passed) for name, df, found in zip(RELEASED, (orders, customers, dim, gold), violations)]
    return orders.sparkSession.createDataFrame(report, "table_name string, rows long, violations long, released boolean")


def gold_release_checked(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild silver and gold, and release the four tables together only if all are sound."""
    tables = ReleasedTables(store or jobs.default_store(spark, "releases", data_dir), RELEASED)
    return release_checked(jobs.silver_orders_frame(spark, data_dir), jobs.silver_customers_frame(spark, data_dir), tables)
