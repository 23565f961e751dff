"""Run one job over a folder of stored tables from the command line.

    python -m optlake option_fetch_plan /data/tables
    python -m optlake index_price_at /data/tables --param as_of="2024-04-01 00:00:00" --output /data/out/prices
    python -m optlake --list

Without ``--output`` the first rows are printed; with it the whole result is
written as Parquet to a new folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from optlake import jobs
from optlake.session import build_session


def available_jobs() -> dict:
    """Public job functions of ``optlake.jobs`` (those taking a session and a tables folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params[:2] == ["spark", "root"]:
            out[name] = fn
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if text in ("true", "false"):
        return text == "true"
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m optlake", description="Run an optlake job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster sizing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.tables:
        parser.error("give a job name from --list and a tables folder")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)
    spark = build_session(args.master, cluster=args.cluster)
    result = found[args.job](spark, args.tables, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
