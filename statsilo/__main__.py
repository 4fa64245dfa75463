"""Run one ready-made job over a folder of tables.

    python -m statsilo JOB FOLDER [--output PATH] [--show N]

The job's rows are written as Parquet to ``--output`` (or ``--show`` prints the
first rows). Jobs that write tables use the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from statsilo.plans import jobs
from statsilo.streaming import jobs as stream_jobs

HELPERS = {"copy_stored_table", "newest_load_time", "latest_receipt"}


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS \
                    and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available()
    parser = argparse.ArgumentParser(prog="statsilo", description="Run a statsilo job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known), metavar="JOB", help="one of: " + ", ".join(sorted(known)))
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"statsilo-{args.job}").getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
