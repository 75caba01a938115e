"""Run one job from the command line.

    python -m shoplake JOB ROOT [--output FOLDER] [--show N] [--shuffle-partitions N]

``ROOT`` holds one Parquet dataset per table. The result is shown, or written as
Parquet to ``--output`` (a folder that must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplake import jobs
from shoplake.settings import recommended_conf

JOBS = {
    name: fn
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shoplake",
        description="Run one shoplake job.",
        epilog="jobs:\n" + "\n".join(f"  {n:36} {JOBS[n].__doc__}" for n in sorted(JOBS)),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of the jobs listed below")
    parser.add_argument("root", help="folder with one Parquet dataset per table")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--shuffle-partitions", type=int, help="default: 200; give one per GiB of a larger table")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"shoplake {args.job}")
        .config(map=recommended_conf(shuffle_partitions=args.shuffle_partitions))
        .getOrCreate()
    )
    result = JOBS[args.job](spark, args.root)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
