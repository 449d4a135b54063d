"""Run one named query from the command line.

    python -m ridgeline orders.order_totals_shared /data/raw
    python -m ridgeline weblogs.weblog_top_paths /data/raw --out /data/reports/top_paths

The query is ``<module>.<function>`` under ``ridgeline.plans``; its result is
shown, or written as Parquet when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridgeline", description="Run one named query.")
    parser.add_argument("query", help="<module>.<function> under ridgeline.plans, e.g. orders.order_totals_shared")
    parser.add_argument("root", help="folder of <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"ridgeline.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"ridgeline {args.query}").getOrCreate()
    result = query(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
