"""Run one named job from the command line.

    python -m crashlens JOB DATASET_DIR [--details PATH] [--model PATH] [--out PATH] [--master URL] [--show N]

With ``--out`` the result is written as Parquet to PATH; otherwise the first
rows are printed. Reports and model jobs take a stored details table with ``--details``, scoring jobs a
stored model with ``--model``. ``python -m crashlens --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from crashlens.plans.catalog import jobs
from crashlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description="Run a road-accident analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("dataset", nargs="?", help="folder holding the registry tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--details", help="read the details table that accident_details wrote here instead of joining it anew")
    parser.add_argument("--model", help="use the model that train_random_forest or score_deliveries stored here")
    parser.add_argument("--master", default=None, help="Spark master URL (default: the one spark-submit gives)")
    parser.add_argument("--partitions", type=int, default=200, help="shuffle partitions before adaptive coalescing")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not args.job or not args.dataset:
        parser.error("JOB and DATASET_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    stored = {name: value for name in ("details", "model") if (value := getattr(args, name))}
    if unknown := stored.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown)}")

    spark = build_session(args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.dataset, **stored)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
