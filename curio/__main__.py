"""Command line: list the jobs or run one over a folder of staging tables.

    python -m curio list
    python -m curio run plan_approval_counts /data/staging --show 20
    python -m curio run annotation_trend /data/staging --out /data/reports/annotation_trend
"""

from __future__ import annotations

import argparse
import sys

from curio import jobs


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m curio", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=job_names())
    run.add_argument("root", help="folder holding the staging tables as <name>.parquet")
    run.add_argument("--out", help="write the result as Parquet here (full refresh)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", default=None, help="Spark master; default: the environment's")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    from curio.session import DEFAULT_CONF
    builder = SparkSession.builder.appName(f"curio {args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
