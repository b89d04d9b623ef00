"""Run one job from the command line.

    python -m quayside reports.daily_purchase_totals /data/tables --show 20
    python -m quayside loading.verify_published_run /data/tables --write /data/out/verify

The job is ``<module>.<function>`` of ``quayside.plans`` taking (spark, folder).
Without ``--write`` the first rows are shown; with it the whole result is
written as Parquet to a new path.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quayside", description="Run a quayside job.")
    parser.add_argument("job", help="<module>.<function> in quayside.plans, e.g. reports.daily_purchase_totals")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="write the whole result as Parquet to this new path")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must be <module>.<function>")
    job = getattr(importlib.import_module(f"quayside.plans.{module_name}"), function_name)

    spark = SparkSession.builder.appName(f"quayside {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
