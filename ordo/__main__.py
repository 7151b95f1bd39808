"""Run a job from the command line.

    python -m ordo list
    python -m ordo run sku_sales_rollup /data/warehouse /data/out/sku_rollup [--format parquet]

Under ``spark-submit`` the session comes from the submit options. A job reads
the Parquet tables of the warehouse folder and its result is written to the
output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from ordo.plans import cameras, events, flowers, live, people, sales, site, spend, streams

MODULES = [events, spend, sales, site, cameras, people, flowers, streams, live]

#: Functions with the job signature that only read an input table.
READERS = {"catalog", "sales", "messages"}


def jobs() -> dict[str, Callable]:
    """Every job of ``ordo.plans`` that is a function of ``(spark, base_dir)``."""
    found: dict[str, Callable] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in READERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordo", description="Run an ordo job.")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding the input tables as {name}.parquet")
    run.add_argument("output", help="folder to write the result to; must not exist")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m ordo list`")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ordo {args.job}").getOrCreate()
    result = available[args.job](spark, args.base_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
