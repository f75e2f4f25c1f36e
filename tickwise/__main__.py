"""Command-line runner: ``python -m tickwise JOB ROOT [--out PATH] [--show N]``.

Runs one job over the tables under ROOT and either writes its result as
Parquet to PATH or prints the first N rows.  ``python -m tickwise --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickwise.plans import candles, history, indicators, ingest, overview, serving, streams, trades
from tickwise.session import build_session


def jobs() -> dict:
    """Every runnable job: functions of (spark, root, **params) in the plan
    modules whose other parameters all have defaults."""
    out = {}
    for module in (candles, trades, ingest, indicators, history, overview, serving, streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
