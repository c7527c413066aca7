"""Run one job from the command line.

    python -m logwarden conversion_funnel /data/shop --output /results/funnel
    spark-submit --py-files logwarden.zip logwarden/__main__.py conversion_funnel /data/shop \\
        --output /results/funnel --format parquet

Without ``--output`` the first rows are printed. Jobs are listed with
``python -m logwarden --list``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from logwarden.plans import (business, dashboards, detection, evaluation, ingest, learning,
                             security, sketches, streams, traffic, windows)
from logwarden.session import build_session

MODULES = [detection, security, business, traffic, windows, evaluation, ingest, streams,
           sketches, learning, dashboards]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and \
                    signature.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="logwarden", description="Run one analytics job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. conversion_funnel")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet table per name")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("a job name and a data folder are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(f"logwarden-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
