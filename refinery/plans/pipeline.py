"""Bronze loads and the full refresh of all six layer tables.

Bronze keeps the raw text exactly as delivered, plus one load stamp per run.
Silver and gold each read only the stored table of the layer before, so a
failed or partial run never mixes layers, and a rerun replaces every table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from refinery.operators.model import find_hot_keys
from refinery.plans import reports
from refinery.plans import retail as RT
from refinery.plans import rules as R
from refinery.sources.csv import read_raw_csv
from refinery.sources.tables import TableStore


# Customer ids holding more than this share of the orders are joined by broadcast.
HOT_KEY_SHARE = 0.01


def load_time_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def bronze_frame(spark: SparkSession, path: str, fields, load_time: dt.datetime) -> DataFrame:
    """Raw CSV files under an all-text schema, stamped with one load time."""
    return RT.stamp_ingest(read_raw_csv(spark, path, fields).select(*fields), load_time)


def load_bronze_orders(spark: SparkSession, orders_path: str, store: TableStore, load_time: dt.datetime | None = None) -> DataFrame:
    """Load landed order CSV files and replace table bronze_orders."""
    frame = bronze_frame(spark, orders_path, R.ORDER_FIELDS, load_time or load_time_now())
    return store.replace(frame, "bronze", "bronze_orders")


def load_bronze_customers(spark: SparkSession, customers_path: str, store: TableStore, load_time: dt.datetime | None = None) -> DataFrame:
    """Load landed customer CSV files and replace table bronze_customers."""
    frame = bronze_frame(spark, customers_path, R.CUSTOMER_FIELDS, load_time or load_time_now())
    return store.replace(frame, "bronze", "bronze_customers")


def full_refresh(
    spark: SparkSession,
    orders_path: str,
    customers_path: str,
    store: TableStore,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """CSV files -> bronze -> silver -> gold, replacing all six tables.

    One load time stamps both bronze tables; it stands in for the arrival time
    when silver keeps the latest customer row.  Returns the stored
    ``gold_fact_Sales``."""
    at = load_time or load_time_now()
    load_bronze_orders(spark, orders_path, store, at)
    load_bronze_customers(spark, customers_path, store, at)
    orders = store.replace(
        RT.silver_orders(store.read("bronze", "bronze_orders"), "ingest_timestamp"), "silver", "silver_orders"
    )
    customers = store.replace(
        RT.silver_customers(store.read("bronze", "bronze_customers"), "ingest_timestamp"), "silver", "silver_customers"
    )
    store.replace(RT.dim_customer(customers), "gold", "gold_dim_customer")
    hot = find_hot_keys(orders, "customer_id", HOT_KEY_SHARE)
    gold = RT.sales_summary(RT.sales_enriched(orders, customers, split_null_keys=True, hot_keys=hot))
    return store.replace(gold, "gold", "gold_fact_Sales")


def build_star_schema(silver_orders: DataFrame, silver_customers: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    """Publish the star schema on natural keys: the order fact with its
    product, date and customer dimensions, all in the gold layer."""
    tables = {
        "fact_orders": reports.fact_orders(silver_orders),
        "dim_product": reports.dim_product(silver_orders),
        "dim_date": reports.dim_date(silver_orders),
        "gold_dim_customer": RT.dim_customer(silver_customers),
    }
    return {name: store.replace(df, "gold", name) for name, df in tables.items()}
