"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m rivulet list
    python -m rivulet run customer_spend_ranking --tables /data/tables --out /data/out/spend
    spark-submit --master yarn rivulet_main.py run ...    (any file that calls rivulet.cli.main)

Without ``--out`` the first rows are printed. Batch results are written as parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import hero_jobs, message_jobs, people_jobs, purchase_jobs, stream_jobs, text_jobs, weather_jobs

PLAN_MODULES = [text_jobs, purchase_jobs, people_jobs, weather_jobs, hero_jobs, message_jobs, stream_jobs]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function taking exactly (spark, base_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="new folder for the result (parquet); prints rows when absent")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"rivulet-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
