"""Run one report from the command line.

    python -m tidemark list
    python -m tidemark run hot_categories /data/tables [--out /data/reports/hot --format parquet] [--master local[*]]

Every ``run_<name>(spark, tables_dir)`` function of the ``tidemark.plans``
modules is a report.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import ads, baskets, cells, customers, logs, products, profiles, sensors, storage, visit_joins, visits
from tidemark.session import build_session

MODULES = (visits, visit_joins, customers, products, baskets, ads, logs, cells, profiles, storage, sensors)


def reports() -> dict:
    found = {}
    for module in MODULES:
        for attr in sorted(dir(module)):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None, help="master for a local run; omit under spark-submit")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available:
        print(f"unknown report {args.report}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    df = available[args.report](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").format(args.format).save(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
