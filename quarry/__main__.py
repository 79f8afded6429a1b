"""Run one job from the command line.

    python -m quarry JOB TABLES_DIR [--master local[8]] [--out PATH] [--show N]

JOB is the name of a job function in ``quarry.plans`` (for example
``word_count_top10_job`` or ``pagerank``); ``python -m quarry --list`` prints
them.  The result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import graph_jobs, price_jobs, search_jobs, spam_jobs, text_jobs

MODULES = (text_jobs, search_jobs, graph_jobs, spam_jobs, price_jobs)


def jobs() -> dict:
    """Public functions of the plan modules that take ``(spark, tables_dir, ...)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from quarry.session import build_session

    spark = build_session(master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
