"""Run one report from the command line.

    python -m tallyspark --list
    python -m tallyspark state_revenue /data/tables --show 20
    python -m tallyspark monthly_traffic /data/tables --out /shared/reports/monthly

Reports that write files use ``--out`` (a folder that must not exist yet) or a new
folder under ``spark.checkpoint.dir``. ``--master`` is only for local runs; under
``spark-submit`` the cluster's session is used.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tallyspark.plans import (
    catalog, customers, navigation, order_table, rollup, sales, staff, streams, vectors, visits, weblogs,
)
from tallyspark.session import build_session

MODULES = (catalog, visits, sales, order_table, customers, staff, vectors, weblogs, navigation, rollup, streams)


def jobs() -> dict:
    """Report name -> job function, found as the ``<name>_job`` functions of the plans."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one report and print its first rows."""
    parser = argparse.ArgumentParser(prog="tallyspark", description="Run one tallyspark report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--out", help="output folder for reports that write files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[*]")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return
    if args.report not in available or not args.data_dir:
        parser.error(f"unknown report {args.report!r} or missing data_dir; see --list")
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    job = available[args.report]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
