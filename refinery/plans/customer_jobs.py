"""Jobs about who buys: customers as known at the time, their lifetime value, one
master record per person, and what they buy together.  Each takes a SparkSession
and the folder of input tables, as the jobs in :mod:`refinery.plans.jobs`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.operators.asof import with_version_as_of
from refinery.operators.baskets import frequent_pairs, next_items
from refinery.operators.model import find_hot_keys
from refinery.operators.ranking import even_groups, global_rank
from refinery.operators.survivorship import surviving
from refinery.plans import jobs
from refinery.plans import retail as RT
from refinery.plans.pipeline import HOT_KEY_SHARE
from refinery.sources.tables import TableStore

VERSION_ATTRS = ("customer_name", "city", "state", "loyalty_points", "status")


def orders_with_history(orders: DataFrame, history: DataFrame, hot_keys: Sequence = ()) -> DataFrame:
    """Every order with its customer as known when the order day ended.

    Orders of very frequent customers, ``hot_keys``, are left where they are."""
    orders = orders.select("order_id", "order_date", "customer_id", "product_id", "category", "total_amount")
    dated = orders.withColumn("day_end", F.date_add("order_date", 1).cast("timestamp"))
    known = with_version_as_of(dated, history, "customer_id", "day_end", "valid_from", VERSION_ATTRS, hot_keys=hot_keys)
    return known.select(*orders.columns, *VERSION_ATTRS, "valid_from", "known_then")


def sales_with_customer_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Order fact with each customer as known on the order day, so that a move doesn't
    rewrite past sales; replaces tables dim_customer_history and fact_sales_history."""
    store = store or jobs.default_store(spark, "customer_history", data_dir)
    orders = store.replace(jobs.silver_orders_frame(spark, data_dir), "silver", "silver_orders")
    history = jobs.dim_customer_history(spark, data_dir, store)
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    return store.replace(orders_with_history(orders, history, hot), "gold", "fact_sales_history")


def lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer with an id: revenue, orders, tenure and revenue decile (1 is highest)."""
    bought = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count("order_id").alias("orders"), F.sum("total_amount").alias("revenue")
    )
    totals = customers.where("customer_id IS NOT NULL").select("customer_id", "registration_date").join(bought, "customer_id", "left")
    totals = totals.select(
        "customer_id", "registration_date", "last_order_date", F.datediff("last_order_date", "registration_date").alias("tenure_days"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    ranked = global_rank(totals.withColumn("_order", -F.col("revenue")), ["_order", "customer_id"])
    return ranked.withColumn("decile", even_groups(F.col("rank"), ranked.count(), 10)).drop("_order", "rank")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order count and tenure of every silver customer, in revenue deciles."""
    return lifetime_value(jobs.silver_customers_frame(spark, data_dir), jobs.silver_orders_frame(spark, data_dir))


def golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """One record per identity cluster: every field from the newest account that knows it.

    Empty text and gender U count as unknown.  City and state stay together, the
    status is the newest account's, points add up and the earliest registration counts."""
    text = lambda c: F.when(F.col(c) != "", F.col(c))
    place = F.struct(text("city").alias("city"), text("state").alias("state"))
    fields = {c: text(c) for c in ("customer_name", "email", "phone", "status")} | {
        "gender": F.when(F.col("gender") != "U", text("gender")), "date_of_birth": F.col("date_of_birth"),
        "place": F.when(text("city").isNotNull() | text("state").isNotNull(), place),
    }
    newest_first = [-F.unix_micros("received_at"), F.col("customer_id")]
    merged = customers.join(clusters.select("customer_id", "cluster_id"), "customer_id").groupBy("cluster_id").agg(
        F.count("*").alias("accounts"), F.sum("loyalty_points").cast("long").alias("loyalty_points"), F.min("registration_date").alias("registration_date"),
        *(value.alias(name) for name, value in surviving(fields, newest_first).items()),
    )
    return merged.select(
        "cluster_id", "accounts", "customer_name", "email", "phone", F.coalesce("gender", F.lit("U")).alias("gender"), "date_of_birth",
        "place.city", "place.state", "loyalty_points", "status", "registration_date",
    )


def customer_golden_records(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """One master record per person behind several accounts; replaces tables
    customer_master and customer_master_map (customer_id to cluster_id)."""
    store = store or jobs.default_store(spark, "golden_records", data_dir)
    customers = store.replace(jobs.silver_customers_frame(spark, data_dir), "silver", "silver_customers").where("customer_id IS NOT NULL")
    clusters = store.replace(jobs.identity_clusters(customers).select("customer_id", "cluster_id"), "gold", "customer_master_map")
    return store.replace(golden_records(customers, clusters), "gold", "customer_master")


def _bought(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.shop_orders(spark, data_dir).where(RT.quantity_value("quantity") >= 0)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that at least 1% of customers have both bought, with support,
    confidence and lift."""
    pairs = frequent_pairs(_bought(spark, data_dir), "customer_id", "product_id")
    share = lambda n: F.col(n) / F.col("baskets")
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("customers"), share("together").alias("support"),
        (F.col("together") / F.col("baskets_a")).alias("confidence_a_to_b"), (F.col("together") / F.col("baskets_b")).alias("confidence_b_to_a"),
        (share("together") / (share("baskets_a") * share("baskets_b"))).alias("lift"),
    )


def next_product_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five products to offer each customer next: the most similar to one already
    bought, which is given as the reason."""
    return next_items(_bought(spark, data_dir), "customer_id", "product_id")


def purchase_habits(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with orders: the most frequent category, product and store, and the
    median number of days between order days.

    Orders are first counted per customer and value, so a frequent customer's orders
    never come together; only their different values do."""
    kinds = {"category": "category", "product": "product_id", "store": "store_location", "day": "order_date"}
    entries = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("value")) for k, c in kinds.items()))
    counts = orders.where("customer_id IS NOT NULL").select("customer_id", F.inline(entries)).groupBy("customer_id", "kind", "value").agg(F.count("*").alias("n"))
    of = lambda kind: (F.col("kind") == kind) & F.col("value").isNotNull()
    usual = lambda kind: F.min(F.when(of(kind), F.struct(-F.col("n"), F.col("value").alias("value"))))["value"].alias(f"usual_{kind}")
    habits = counts.groupBy("customer_id").agg(
        F.sum(F.when(F.col("kind") == "day", F.col("n"))).alias("orders"), usual("category"), usual("product"), usual("store"),
        F.array_sort(F.collect_list(F.when(of("day"), F.col("value").cast("date")))).alias("days"),
    )
    after = F.slice("days", 2, F.greatest(F.size("days") - 1, F.lit(0)))
    gaps = F.array_sort(F.filter(F.zip_with(after, "days", F.datediff), lambda gap: gap.isNotNull()))
    middle = lambda n: F.get("gaps", F.floor((F.size("gaps") - n) / 2).cast("int"))
    return habits.withColumn("gaps", gaps).join(customers.select("customer_id", "customer_name"), "customer_id").select(
        "customer_id", "customer_name", "orders", "usual_category", "usual_product", "usual_store", F.size("days").cast("long").alias("order_days"),
        F.when(F.size("gaps") > 0, (middle(1) + middle(0)) / 2).alias("usual_gap_days"),
    )


def customer_purchase_habits(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """What, where and how often each customer usually buys, for well-timed offers.

    Replaces tables silver_orders and silver_customers, both arranged by customer, so that
    joins by customer move neither; very frequent customers are read apart, by many tasks."""
    store = store or jobs.default_store(spark, "purchase_habits", data_dir)
    hot = find_hot_keys(jobs.shop_orders(spark, data_dir), "customer_id", HOT_KEY_SHARE)
    orders = store.replace_arranged(jobs.silver_orders_frame(spark, data_dir), "silver", "silver_orders", "customer_id", hot)
    customers = store.replace_arranged(jobs.silver_customers_frame(spark, data_dir), "silver", "silver_customers", "customer_id")
    frequent = F.col("customer_id").isin(hot)
    rest = purchase_habits(orders.where(~frequent), customers)
    return rest.unionByName(purchase_habits(store.read_unarranged("silver", "silver_orders").where(frequent), customers.where(frequent)))
