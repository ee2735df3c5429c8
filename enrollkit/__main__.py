"""Run one packaged job from the command line.

    python -m enrollkit JOB TABLES [--output DIR] [--master URL] [--show N]

JOB is a job name from ``enrollkit.plans.jobs`` or ``enrollkit.streaming.jobs``
(``python -m enrollkit --list`` prints them). TABLES is the folder holding the
source tables. With ``--output`` the result is written there as Parquet;
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from enrollkit.plans import jobs
from enrollkit.session import build_session
from enrollkit.streaming import jobs as streaming_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "location"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m enrollkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = build_session(f"enrollkit-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
