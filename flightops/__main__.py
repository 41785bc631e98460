"""Run one job from the command line.

    python -m flightops JOB FOLDER [--output PATH] [--rows N]

FOLDER holds the tables as ``<table>.parquet``. Without ``--output`` the first
``--rows`` result rows are shown; with it the whole result is written there as
Parquet (the folder must not exist yet). ``python -m flightops --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from flightops import jobs


def available_jobs() -> dict[str, object]:
    """Public job functions of ``flightops.jobs``: name -> function(spark, folder)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m flightops", description="Run one flight-operations job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. busiest_routes")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:45s} {summary}")
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; use --list")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"flightops-{args.job}").config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = known[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
