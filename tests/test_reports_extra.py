"""Delivery and status reports against a pandas recomputation."""

import pandas as pd
from pyspark.sql import functions as F

from refinery.plans import jobs


def test_late_arrival_profile(spark, sf001):
    out = jobs.late_arrival_profile(spark, sf001).toPandas().set_index("extract_file")
    raw = jobs.shop_orders(spark, sf001).select(
        "extract_file", "received_at", jobs.RT.order_date_value("order_date").alias("d")
    ).toPandas()
    raw["lag"] = (pd.to_datetime(raw["received_at"]).dt.normalize() - pd.to_datetime(raw["d"])).dt.days
    for f, grp in raw.groupby("extract_file"):
        row = out.loc[f]
        assert row["rows"] == len(grp)
        assert row["dated_rows"] == grp["d"].notna().sum()
        assert row["late_rows"] == (grp["lag"] > jobs.LATE_AFTER_DAYS).sum()


def test_order_status_mix_adds_up(spark, sf001):
    mix = jobs.order_status_mix(spark, sf001)
    overall = jobs.revenue_kpis_overall(spark, sf001).first()
    tot = mix.agg(F.sum("orders").alias("o"), F.sum("revenue").alias("r")).first()
    assert tot.o == overall.orders
    assert abs(tot.r - overall.revenue) <= 1e-6 * max(1.0, abs(overall.revenue))


def test_store_and_payment_reports(spark, odd):
    silver = jobs.silver_orders_frame(spark, odd).toPandas()
    silver["Year"] = pd.to_datetime(silver["order_date"]).dt.year
    stores = jobs.store_sales_summary(spark, odd).toPandas()
    assert stores["orders"].sum() == silver["order_id"].notna().sum()
    assert abs(stores["revenue"].sum() - silver["total_amount"].sum()) < 1e-6 * max(1.0, silver["total_amount"].abs().sum())
    mix = jobs.payment_method_mix(spark, odd).toPandas()
    shares = mix.dropna(subset=["order_share"]).groupby(["Year", "Month"], dropna=False)["order_share"].sum()
    assert ((shares - 1.0).abs() < 1e-9).all()
    assert mix["orders"].sum() == silver["order_id"].notna().sum()


def test_rfm_scores(spark, odd):
    seg = jobs.customer_rfm_segments(spark, odd).toPandas()
    enriched = jobs.sales_enriched(spark, odd).toPandas()
    known = {r.customer_id for r in jobs.silver_customers_frame(spark, odd).select("customer_id").collect()} - {None}
    matched = enriched[enriched["customer_id"].isin(known)]
    assert len(seg) == matched["customer_id"].nunique()
    for c in ("r_score", "f_score", "m_score"):
        vals = seg[c].dropna()
        assert vals.between(1, 5).all()
    by_f = seg.sort_values("frequency")
    assert by_f["f_score"].is_monotonic_increasing
    by_r = seg.dropna(subset=["recency_days"]).sort_values("recency_days")
    assert seg[seg["recency_days"].isna()]["r_score"].isna().all()
    assert by_r["r_score"].is_monotonic_decreasing
    freq = matched.groupby("customer_id")["order_id"].nunique()
    assert (seg.set_index("customer_id")["frequency"] == freq.reindex(seg["customer_id"]).values).all()


def test_discount_and_return_reports(spark, odd):
    enriched = jobs.sales_enriched(spark, odd).toPandas()
    valued = enriched[enriched["total_amount"].notna()].copy()
    q = pd.to_numeric(valued["quantity"].str.strip(), errors="coerce")
    gross = (q * valued["unit_price"].astype(float)).sum()
    imp = jobs.discount_impact_by_category(spark, odd).toPandas()
    assert imp["orders"].sum() == len(valued)
    assert abs(imp["gross_value"].sum() - gross) <= 1e-6 * max(1.0, abs(gross))
    assert abs((imp["gross_value"] - imp["revenue"] - imp["discount_given"]).abs().max()) < 1e-6 * max(1.0, abs(gross))
    silver = jobs.silver_orders_frame(spark, odd).toPandas()
    rr = jobs.return_rate_by_product(spark, odd).toPandas()
    back = silver["order_status"].fillna("").str.strip().str.upper().isin(["RETURNED", "CANCELLED"])
    assert rr["returned"].sum() == (back & silver["order_id"].notna()).sum()
    assert rr["return_rate"].dropna().between(0, 1).all()
