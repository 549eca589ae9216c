"""Run one warehouse job over a folder of input tables.

    python -m marquee <job> <data_dir> [--out <folder>] [--show N] [--master local[8]]

``<job>`` is the name of a function in ``marquee.plans.jobs`` (for example
``top_movies_last_week`` or ``warehouse_refresh``). With ``--out`` the result
is written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from marquee.plans import jobs
from marquee.session import get_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    spark = get_session(master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
