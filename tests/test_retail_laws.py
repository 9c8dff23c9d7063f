"""Laws of the retail jobs over the test tables, including the odd copy with
NULLs, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from refinery.plans import jobs
from refinery.plans import retail as RT
from refinery.plans import rules as R


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def test_silver_orders_unique_and_from_inputs(spark, data):
    silver = jobs.silver_orders_frame(spark, data)
    assert silver.count() == silver.select("order_id").distinct().count()
    raw = jobs.shop_orders(spark, data).select(*R.ORDER_FIELDS, "received_at")
    cleaned = RT.clean_orders(raw).select(*silver.columns)
    assert silver.exceptAll(cleaned).count() == 0
    assert silver.filter(F.col("quantity").try_cast("int") < 0).count() == 0


def test_silver_customers_latest_valid(spark, data):
    silver = jobs.silver_customers_frame(spark, data)
    assert silver.count() == silver.select("customer_id").distinct().count()
    assert silver.filter(~F.col("email_valid")).count() == 0
    latest = jobs.latest_customer_rows(spark, data)
    assert silver.count() == RT.finish_customers(latest).count()
    assert set(silver.select("status").distinct().toPandas()["status"]) <= {"ACTIVE", "INACTIVE", "UNKNOWN"}
    assert set(silver.select("gender").distinct().toPandas()["gender"]) <= {"M", "F", "U"}


def test_enrichment_preserves_rows(spark, data):
    silver = jobs.silver_orders_frame(spark, data)
    enriched = jobs.sales_enriched(spark, data)
    assert enriched.count() == silver.count()
    trimmed = jobs.enrich_orders_trimmed_keys(spark, data)
    assert trimmed.count() == silver.count()
    matched = enriched.filter(F.col("customer_name").isNotNull()).select("order_id", "customer_name")
    again = trimmed.select("order_id", "customer_name")
    assert matched.exceptAll(again).count() == 0


def test_gold_reconciles_with_silver(spark, data):
    rec = jobs.revenue_reconciliation(spark, data).first()
    silver = jobs.silver_orders_frame(spark, data)
    assert rec.silver_rows == silver.count()
    assert rec.gold_revenue == pytest.approx(rec.silver_revenue, rel=1e-9)
    assert rec.gold_orders == silver.filter(F.col("order_id").isNotNull()).count()
    orphans = jobs.orphan_orders(spark, data)
    assert orphans.agg(F.sum("total_amount")).first()[0] == pytest.approx(rec.orphan_revenue, rel=1e-9)
    assert set(orphans.select("reason").distinct().toPandas()["reason"]) <= {"null_key", "near_match", "missing"}


def test_quarantines_complete_the_input(spark, data):
    store = jobs.TableStore.fresh(spark)
    q = jobs.silver_orders_quarantine(spark, data, store)
    assert q.count() + jobs.silver_orders_frame(spark, data).count() == jobs.shop_orders(spark, data).count()
    dup = q.filter("reason = 'duplicate'").count()
    deduped = jobs.dedup_orders_by_key(spark, data).count()
    assert dup == jobs.shop_orders(spark, data).count() - deduped
    qc = jobs.silver_customers_quarantine(spark, data, store)
    assert qc.count() + jobs.silver_customers_frame(spark, data).count() == jobs.shop_customers(spark, data).count()


def test_funnel_matches_profiles(spark, data):
    f = jobs.silver_orders_funnel(spark, data).first()
    prof = jobs.order_key_profile(spark, data).first()
    assert f.input_rows == prof.rows
    assert f.deduplicated_rows == prof.rows_after
    assert f.kept_rows == jobs.silver_orders_frame(spark, data).count()


def test_kpis_add_up(spark, data):
    overall = jobs.revenue_kpis_overall(spark, data).first()
    for fn in (jobs.revenue_kpis_by_category, jobs.revenue_kpis_by_state, jobs.revenue_kpis_by_product):
        parts = fn(spark, data).agg(F.sum("revenue").alias("r"), F.sum("orders").alias("o"), F.sum("units").alias("u")).first()
        assert parts.r == pytest.approx(overall.revenue, rel=1e-9)
        assert parts.o == overall.orders and parts.u == overall.units
    monthly = jobs.sales_trend_monthly(spark, data)
    split = jobs.sales_trend_by_category(spark, data).groupBy("Year", "Month").agg(F.sum("orders").alias("o"), F.sum("units").alias("u"))
    joined = monthly.join(split, (monthly.Year.eqNullSafe(split.Year)) & (monthly.Month.eqNullSafe(split.Month)))
    assert joined.filter((F.col("orders") != F.col("o")) | ~F.col("units").eqNullSafe(F.col("u"))).count() == 0
    assert joined.count() == monthly.count()


def test_approximate_reports(spark, data):
    exact = jobs.monthly_active_customers(spark, data).withColumnRenamed("customers", "exact")
    approx = jobs.monthly_active_customers_approx(spark, data)
    j = exact.join(approx, ["Year", "Month"], "full")
    assert j.count() == exact.count()
    assert j.filter(F.abs(F.col("customers") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    enriched = jobs.sales_enriched(spark, data).select("category", "total_amount").toPandas()
    q = jobs.order_value_quantiles_approx(spark, data).toPandas()
    import math

    for _, row in q.iterrows():
        cat = row["category"]
        vals = sorted(enriched[(enriched["category"].isna()) if cat is None else (enriched["category"] == cat)]["total_amount"].dropna())
        n = len(vals)
        assert row["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if n == 0:
                assert row[name] is None or math.isnan(row[name])
                continue
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products(spark, data):
    top = jobs.top_products_per_category(spark, data)
    assert top.groupBy("category").count().filter("count > 5").count() == 0
    per = (
        jobs.sales_enriched(spark, data)
        .filter(F.col("category").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("category", "product_id").agg(F.sum("total_amount").alias("revenue")).toPandas()
    )
    for cat, grp in per.groupby("category"):
        grp = grp.assign(_null=grp["revenue"].isna()).sort_values(["_null", "revenue", "product_id"], ascending=[True, False, True])
        want = list(grp["product_id"][:5])
        got = [r.product_id for r in top.filter(F.col("category") == cat).orderBy("rank").collect()]
        assert got == want


def test_star_schema(spark, data):
    store = jobs.TableStore.fresh(spark)
    fact = jobs.star_fact_orders(spark, data, store)
    silver = jobs.silver_orders_frame(spark, data)
    assert fact.count() == silver.count()
    prod = jobs.star_dim_product(spark, data, store)
    assert prod.count() == silver.filter(F.col("product_id").isNotNull()).select("product_id").distinct().count()
    pairs = silver.select("product_id", "product_name", "category")
    assert prod.exceptAll(pairs).count() == 0
    dates = jobs.star_dim_date(spark, data, store)
    assert dates.count() == silver.filter(F.col("order_date").isNotNull()).select("order_date").distinct().count()
    bad = dates.filter(F.col("date_key") != F.date_format("order_date", "yyyyMMdd").cast("int"))
    assert bad.count() == 0
    assert dates.filter((F.col("day_of_week") < 1) | (F.col("day_of_week") > 7)).count() == 0


def test_profiles(spark, data):
    raw = jobs.shop_orders(spark, data)
    n = raw.count()
    cats = jobs.category_distinct_values(spark, data)
    assert cats.agg(F.sum("rows")).first()[0] == n
    prof = jobs.column_null_profile(spark, data)
    assert prof.count() == len(R.ORDER_FIELDS) + len(R.CUSTOMER_FIELDS)
    assert prof.filter((F.col("table_name") == "shop_orders") & (F.col("rows") != n)).count() == 0
    for c in ("category", "discount"):
        row = prof.filter((F.col("table_name") == "shop_orders") & (F.col("column_name") == c)).first()
        assert row.nulls == raw.filter(F.col(c).isNull()).count()
        assert row.distinct_values == raw.select(c).filter(F.col(c).isNotNull()).distinct().count()
    conflicts = jobs.product_name_conflicts(spark, data)
    assert conflicts.filter("names < 2").count() == 0


def test_history_versions(spark, data):
    hist = jobs.customer_history(jobs.shop_customers(spark, data))
    assert hist.groupBy("customer_id", "valid_from").count().filter("count > 1").count() == 0
    assert hist.filter("is_current").count() == hist.select("customer_id").distinct().count()


def test_star_schema_tables(spark, data):
    from refinery.plans.pipeline import build_star_schema

    store = jobs.TableStore.fresh(spark)
    silver = jobs.silver_orders_frame(spark, data)
    tables = build_star_schema(silver, jobs.silver_customers_frame(spark, data), store)
    fact = tables["fact_orders"]
    keys = tables["dim_date"].select("date_key")
    missing = fact.filter(F.col("date_key").isNotNull()).join(keys, "date_key", "left_anti")
    assert missing.count() == 0
    assert fact.count() == silver.count()
