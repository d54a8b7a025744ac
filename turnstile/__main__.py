"""Run one job from the command line and write its result.

    python -m turnstile JOB TABLES_DIR [OUTPUT]
    spark-submit turnstile/__main__.py JOB TABLES_DIR [OUTPUT]

Without OUTPUT the first rows are printed; with it the result is written
as Parquet.  ``python -m turnstile --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from turnstile.plans import forecasting, governance, kpis, loading, planning, report_tables, reports, scoring, timeseries
from turnstile.session import build_session

MODULES = (kpis, timeseries, reports, forecasting, planning, loading, report_tables, scoring, governance)


def jobs() -> dict:
    """Every job of the form (spark, tables_dir) -> DataFrame, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="turnstile", description="Run a ticketing analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalog.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in catalog or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR")
    spark = build_session(f"turnstile-{args.job}")
    df = catalog[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
