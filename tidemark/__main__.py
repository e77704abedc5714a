"""Command line: list the jobs, or run one over a folder of tables and save or show its result.

    python -m tidemark list
    python -m tidemark run top_projects --tables /data/tables --out /data/results/top_projects
    python -m tidemark run bot_counts --tables /data/tables --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import (cells, corpus, delivery, departments, disputes, edits, graph, hours, keyed, pageviews, people, reports,
                            sales, userfn)

MODULES = [pageviews, people, departments, graph, cells, sales, corpus, edits, hours, disputes, keyed, delivery, reports, userfn]

# Parts of jobs that also read a folder of tables.
NOT_JOBS = {"follower_graph", "filled_employees", "listed_employees", "decoded_edits", "capture_stream"}


def is_job(fn: object) -> bool:
    """Whether ``fn`` needs a session and a folder of tables, and nothing else."""
    if not inspect.isfunction(fn) or fn.__name__.startswith("_"):
        return False
    parameters = list(inspect.signature(fn).parameters.values())
    return [p.name for p in parameters[:2]] == ["spark", "folder"] and all(p.default is not p.empty for p in parameters[2:])


def jobs() -> dict:
    """Every job ``job(spark, folder) -> DataFrame`` of the plan modules, by name."""
    return {name: fn for name, fn in sorted((name, fn) for module in MODULES for name, fn in vars(module).items()
                                            if getattr(fn, "__module__", "") == module.__name__ and name not in NOT_JOBS and is_job(fn))}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    known = jobs()
    if args.job not in known:
        print(f"unknown job {args.job!r}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    from tidemark.session import build_session

    spark = build_session(master=args.master)
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
