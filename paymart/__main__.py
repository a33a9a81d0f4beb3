"""Run one job over a folder of landed tables: ``python -m paymart <job> <data_dir>``.

Prints the first rows, or with ``--out`` writes the whole result as Parquet.
``python -m paymart --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from paymart import jobs
from paymart.session import build_session


def available() -> dict:
    return {
        name[: -len("_job")]: fn
        for name, fn in vars(jobs).items()
        if name.endswith("_job") and callable(fn)
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paymart")
    parser.add_argument("job", nargs="?", help="job name, e.g. payroll_summary")
    parser.add_argument("data_dir", nargs="?", help="folder of landed Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet into this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(master=args.master)
    result = found[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
