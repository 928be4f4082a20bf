"""Run one job from the command line.

    python -m shopframe JOB DATA_DIR [--output PATH] [--show N]
    spark-submit --py-files shopframe.zip -m shopframe ... (or a small launcher)

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to spark-submit apply. With ``--output`` the result is written as
Parquet to a new folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shopframe.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopframe", description="Run a shopframe job.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="job name; --list shows them")
    parser.add_argument("data_dir", help="folder holding the store tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"shopframe {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
