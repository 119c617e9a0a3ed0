"""Run one job from the command line.

    python -m parcelkit JOB SOURCE_DIR [--as-of 2025-01-01T00:00:00+00:00] [--show 20]
                                       [--output PATH [--format parquet|csv|json]]

JOB is any function of ``parcelkit.jobs`` taking (spark, source_dir); the
session is the one ``spark-submit`` provides, or a local one.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from parcelkit import jobs
from parcelkit.sources.landing import export_table


def available_jobs() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parcelkit", description="Run a parcelkit job.")
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("source_dir", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("--as-of", help="ISO-8601 instant used as the job's clock")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"parcelkit-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = datetime.fromisoformat(args.as_of)
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        export_table(result, args.output, args.format)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
