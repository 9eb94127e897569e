"""Run one job from the command line.

    spark-submit ridewise/__main__.py <job> <tables_dir> [--output PATH] [--format parquet]
    python -m ridewise top_start_stations /data/rides --show 10

``<job>`` is the name of a job function in ``ridewise.plans`` (for example
``trip_report_summary``, ``forecast_metrics``, ``live_station_totals``);
``--list`` prints them.  With ``--output`` the result is written there
(an existing output is an error unless ``--mode overwrite``); otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ridewise.plans import daily, demand, durations, flows, forecast, live, load, quality, reports
from ridewise.plans.tables import CLEAN_TABLE

JOB_MODULES = (reports, daily, durations, flows, quality, demand, forecast, load, live)


def jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job function of the plan modules."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridewise", description="Run a ridewise job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument(
        "--mode", default="errorifexists", help="save mode for --output (default: fail if it exists)"
    )
    parser.add_argument("--clean-table", help="start from this stored clean table, not from the raw export")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = SparkSession.builder.appName(f"ridewise-{args.job}").getOrCreate()
    if args.clean_table:
        spark.conf.set(CLEAN_TABLE, args.clean_table)
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode(args.mode).format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
