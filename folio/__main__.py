"""Run a named catalogue job and write its result as Parquet.

    python -m folio <job> <tables-folder> <output> [--partition-by COL ...] [--files N]

The session comes from ``spark-submit`` or the environment; the output is
replaced.  ``python -m folio --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from folio.jobs import JOBS
from folio.sinks.publish import publish_overwrite


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m folio", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the source tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--partition-by", nargs="*", default=[], help="partition the output by these columns")
    parser.add_argument("--files", type=int, default=None, help="write exactly this many data files")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"folio-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    publish_overwrite(result, args.output, files=args.files, partition_by=args.partition_by)
    return 0


if __name__ == "__main__":
    sys.exit(main())
