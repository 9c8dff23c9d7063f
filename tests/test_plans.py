"""Physical plan shapes the jobs rely on for scale."""

from refinery.plans import jobs
from refinery.plans import retail as RT


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_value_rules_read_one_column(spark, sf001):
    plan = _plan(jobs.parse_order_dates(spark, sf001))
    assert "ReadSchema: struct<order_date:string>" in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_products_per_category(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_needs_no_distinct_expansion(spark, sf001):
    plan = _plan(RT.sales_summary(jobs.enriched_frame(spark, sf001)))
    assert "Expand" not in plan


def test_profile_counts_distinct_values_without_distinct_aggregates(spark, sf001):
    plan = _plan(jobs.column_null_profile(spark, sf001))
    assert "count(distinct" not in plan


def test_quantity_filter_stays_above_deduplication(spark, sf001):
    plan = _plan(jobs.silver_orders_frame(spark, sf001))
    lines = plan.split("\n")
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    filt = next(i for i, line in enumerate(lines) if "Filter" in line and "RLIKE" in line)
    assert filt < window


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    for df in (jobs.silver_orders_frame(spark, sf001), jobs.latest_customer_rows(spark, sf001)):
        lines = _plan(df).split("\n")
        exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
        assert partial and partial[-1] > exchange
