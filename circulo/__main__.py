"""Run one job from the command line.

    python -m circulo list
    python -m circulo overdue_loans_report /data/library --param as_of=2025-01-01 --show 20
    python -m circulo integrity_audit /data/library --out /data/reports/audit

Jobs are the functions of ``circulo.plans.jobs``.  ``--param`` passes
keyword arguments as text (numbers are converted), ``--show`` prints rows,
and ``--out`` writes the result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from circulo.plans import jobs
from circulo.session import builder


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m circulo", description="Run a circulo job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    names = available()
    if args.job == "list":
        for name, fn in sorted(names.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in names or not args.data_dir:
        parser.error("unknown job or missing data_dir; try: python -m circulo list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = builder("circulo-" + args.job).getOrCreate()
    df = names[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        df.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
