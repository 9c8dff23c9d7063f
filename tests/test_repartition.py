"""Silver and gold rows do not depend on how the data is partitioned."""

from pyspark.sql import functions as F

from refinery.plans import jobs
from refinery.plans import retail as RT


def _with_partitions(spark, n, build):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return build().collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)


def test_silver_and_gold_are_partitioning_independent(spark, odd):
    def silver():
        raw = jobs.shop_orders(spark, odd).repartition(5)
        return RT.silver_orders(raw)

    def customers():
        return RT.silver_customers(jobs.shop_customers(spark, odd).repartition(3))

    def gold():
        s = RT.silver_orders(jobs.shop_orders(spark, odd).repartition(7))
        c = RT.silver_customers(jobs.shop_customers(spark, odd))
        return RT.sales_summary(RT.sales_enriched(s, c)).select(
            *[c for c in RT.R.SUMMARY_KEYS], "Total_orders", "Min_price", "Max_price", F.round("Total_revenue", 6)
        )

    for build in (silver, customers, gold):
        a = sorted(map(tuple, _with_partitions(spark, 3, build)), key=repr)
        b = sorted(map(tuple, _with_partitions(spark, 11, build)), key=repr)
        assert a == b
