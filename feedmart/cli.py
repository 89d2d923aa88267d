"""Run one feedmart job from the command line (or ``spark-submit``) and save its result.

    spark-submit --py-files feedmart.zip feedmart/cli.py trades_load /data/tables --out /data/out/trades_load
    python -m feedmart.cli --list

Jobs are the public functions of the ``feedmart.jobs`` modules that take a
session and a tables folder.  Without ``--out`` the job runs and its row count is
printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedmart.jobs import loads, matches, pages, streams, trade_cleaning, trade_summaries

_MODULES = [trade_summaries, trade_cleaning, pages, matches, loads, streams]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function(spark, tables_dir), from the jobs modules."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (a path that does not exist yet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    spark = SparkSession.builder.appName(f"feedmart-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
