import os
import tempfile

from refinery.__main__ import available_jobs, main


def test_cli_lists_and_runs_a_job(spark, sf001, capsys):
    jobs = available_jobs()
    assert "silver_orders_build" in jobs and "revenue_kpis_overall" in jobs and "read_input" not in jobs
    assert main(["list"]) == 0
    assert "revenue_kpis_by_category" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="refinery-cli-"), "kpis")
    assert main(["run", "revenue_kpis_overall", sf001, out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_cli_refreshes_all_tables_from_csv(spark):
    from refinery.plans import rules as R

    # Made-up extracts: one order of one customer.
    folder = tempfile.mkdtemp(prefix="refinery-cli-")
    order = dict(order_id="O1", order_date="2024-01-02", customer_id="C1", product_id="P1", product_name="Lamp",
                 category="home", quantity="2", unit_price="5.00")
    customer = dict(customer_id="C1", customer_name="Ann Example", email="ann@example.com")
    for name, fields, row in (("orders", R.ORDER_FIELDS, order), ("customers", R.CUSTOMER_FIELDS, customer)):
        os.mkdir(os.path.join(folder, name))
        with open(os.path.join(folder, name, "day.csv"), "w", encoding="utf-8") as f:
            f.write(",".join(fields) + "\n" + ",".join(row.get(c, "") for c in fields) + "\n")
    prefix = "cli_" + os.path.basename(folder).replace("-", "_").lower()
    orders, customers, warehouse = (os.path.join(folder, x) for x in ("orders", "customers", "warehouse"))
    assert main(["refresh", orders, customers, warehouse, "--prefix", prefix]) == 0
    tables = ["bronze.bronze_orders", "bronze.bronze_customers", "silver.silver_orders", "silver.silver_customers",
              "gold.gold_dim_customer", "gold.gold_fact_Sales"]
    assert [spark.read.table(f"{prefix}_{t}").count() for t in tables] == [1] * 6
    assert spark.read.table(f"{prefix}_gold.gold_fact_Sales").first().Total_revenue == 10
    assert main(["load", "orders", orders, warehouse, "--prefix", prefix]) == 0


def test_cli_checks_stream_paths(capsys):
    import pytest

    with pytest.raises(SystemExit):
        main(["stream", "silver_orders", "/landing"])
    assert "table_path checkpoint" in capsys.readouterr().err
