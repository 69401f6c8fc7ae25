"""Command line: list the jobs, or run one over a folder of tables.

    python -m wolens list
    python -m wolens run priority_operational_report /data/work_orders
    python -m wolens run clean_work_orders /data/work_orders --output /data/processed/clean --format parquet

Jobs are the functions of :mod:`wolens.plans` that take ``(spark, root)``. Without
``--output`` the result is printed; with it, the result is written to that folder, which
must not exist yet.
The session comes from ``spark-submit``/the environment when one is active, else a local one.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import wolens.plans


def jobs() -> dict:
    """Job name -> function, found by looking for ``(spark, root)`` functions in wolens.plans."""
    found = {}
    for info in pkgutil.iter_modules(wolens.plans.__path__):
        mod = importlib.import_module(f"wolens.plans.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wolens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("root", help="folder holding work_order_rows, asset_register and work_order_feed parquet tables")
    run.add_argument("--output", help="write the result to this new folder instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return

    from pyspark.sql import SparkSession

    from wolens.session import build_local_session, ensure_checkpoint_dir
    from wolens.sources.csv_io import csv_write

    spark = SparkSession.getActiveSession() or build_local_session()
    ensure_checkpoint_dir(spark)
    result = available[args.job](spark, args.root)
    if args.output is None:
        result.show(args.rows, truncate=False)
    elif args.format == "csv":
        csv_write(result, args.output, mode="errorifexists")
    else:
        result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
