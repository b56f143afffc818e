"""Run one named job from the command line.

    python -m tickvault <job> <data_dir> [--show N] [--out PATH] [--master URL]
        [--warehouse PATH] [--budget N] [--target PERCENT] [--watchlist SYMBOLS]

The second line's options are for the jobs that take them.  Prints the first rows of the job's result, or writes the whole result as
Parquet to ``--out``.  ``python -m tickvault --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickvault import jobs
from tickvault.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickvault")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the full result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    inputs = [parser.add_argument("--warehouse", dest="warehouse_dir", help="lasting folder for the tables written"),
              parser.add_argument("--budget", type=float, help="money to invest"),
              parser.add_argument("--target", dest="target_pct", type=float, help="wanted 3-month gain in percent"),
              parser.add_argument("--watchlist", help="comma-separated symbols")]
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"choose a job from --list and give a data folder; got {args.job!r}")
    job = getattr(jobs, args.job)
    given = {i.dest: getattr(args, i.dest) for i in inputs if getattr(args, i.dest) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
