"""Command line: run one job on a folder of landing tables.

    python -m linelens <job> <folder> [--output PATH] [--format parquet|json|csv] [--show N]
    python -m linelens run_all_jobs <folder> --output REPORT_ROOT
    python -m linelens --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import jobs

# Helpers of the jobs module that are inputs, not jobs.
_INPUTS = {"text_lines", "calls", "plays", "salaries", "temperatures", "weather", "citation_pairs", "landing_tables", "read_landing"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith(("_", "write_")) and name not in _INPUTS
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linelens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--output", help="write the result here (run_all_jobs: the report root)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    from .session import build_session

    spark = build_session()
    if args.job == "run_all_jobs":
        result = jobs.run_all_jobs(spark, args.folder, args.output)
        result.show(truncate=False)
        return 0
    result = table[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
