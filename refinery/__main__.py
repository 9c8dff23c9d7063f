"""Command line: run a job, the full refresh or a stream.

    python -m refinery list
    python -m refinery run <job> <data_dir> <out_path> [--format parquet]
    python -m refinery load <orders|customers> <csv_dir> <warehouse_dir> [--prefix refinery]
    python -m refinery refresh <orders_csv_dir> <customers_csv_dir> <warehouse_dir> [--prefix refinery]
    python -m refinery stream <stream> <path>...

Run it with ``spark-submit -m refinery ...`` or plain ``python -m`` for a local
session.  ``run`` writes to a path that must not exist yet.  ``load`` and ``refresh``
replace the layer tables in databases ``<prefix>_bronze``, ``_silver`` and ``_gold``.
``stream`` reads what has landed since its last call."""

from __future__ import annotations

import argparse
import inspect
import sys

from refinery.plans import customer_jobs, jobs, pipeline, sales_jobs
from refinery.sources.tables import TableStore
from refinery.streaming import jobs as streams

# Helpers in the jobs module that are not jobs themselves.
_NOT_JOBS = {
    "default_store", "read_input", "shop_orders", "shop_customers", "extract_lines", "silver_orders_frame",
    "silver_customers_frame", "stored_silver", "enriched_frame", "dated_orders", "orphans", "reconcile", "identity_clusters", "customer_history",
    "predict_categories",
}


def available_jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    modules = (jobs, customer_jobs, sales_jobs)
    for name, fn in (member for module in modules for member in inspect.getmembers(module, inspect.isfunction)):
        if fn.__module__ not in {m.__name__ for m in modules} or name.startswith("_") or name in _NOT_JOBS:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


#: Stream name -> function of the session and the paths that its signature names.
STREAMS = {
    "silver_orders": streams.run_silver_orders,
    "customers": streams.run_customer_upsert,
    "daily_revenue": streams.run_daily_revenue,
    "gold_summary": streams.run_gold_incremental,
}


def stream_paths(name: str) -> list[str]:
    """The paths a stream takes, in order."""
    params = inspect.signature(STREAMS[name]).parameters.values()
    return [p.name for p in params if p.default is p.empty and p.name != "spark"]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refinery")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_path")
    run.add_argument("--format", default="parquet")
    load = sub.add_parser("load", help="replace a bronze table from CSV files")
    load.add_argument("entity", choices=["orders", "customers"])
    load.add_argument("csv_dir")
    refresh = sub.add_parser("refresh", help="replace all six layer tables from CSV files")
    refresh.add_argument("orders_dir")
    refresh.add_argument("customers_dir")
    for command in (load, refresh):
        command.add_argument("warehouse_dir")
        command.add_argument("--prefix", default="refinery")
    stream = sub.add_parser("stream", help="run a stream over what has landed")
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("paths", nargs="+")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.cmd == "list":
        for name, fn in sorted(found.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:34s} {doc}")
        for name in STREAMS:
            print(f"stream {name:27s} {' '.join(stream_paths(name))}")
        return 0
    if args.cmd == "stream" and len(args.paths) != len(stream_paths(args.stream)):
        parser.error(f"{args.stream} takes {' '.join(stream_paths(args.stream))}")
    if args.cmd == "run" and args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'python -m refinery list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"refinery-{args.cmd}").getOrCreate()
    if args.cmd == "run":
        found[args.job](spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.out_path)
    elif args.cmd == "stream":
        STREAMS[args.stream](spark, *args.paths)
    else:
        store = TableStore(spark, args.warehouse_dir, prefix=args.prefix)
        if args.cmd == "refresh":
            pipeline.full_refresh(spark, args.orders_dir, args.customers_dir, store)
        elif args.entity == "orders":
            pipeline.load_bronze_orders(spark, args.csv_dir, store)
        else:
            pipeline.load_bronze_customers(spark, args.csv_dir, store)
    return 0


if __name__ == "__main__":
    sys.exit(main())
