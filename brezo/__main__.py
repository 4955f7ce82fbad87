"""Run one job from the command line and store its result as Parquet.

    python -m brezo rentals.daily_top_resources <data_dir> <output_dir>

The job is ``<module>.<function>`` of ``brezo.plans``.  The session comes
from the environment (``spark-submit`` settings); jobs that write use the
session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brezo", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in brezo.plans, e.g. traffic.jams_by_day")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder for the job's result (Parquet, replaced)")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web page while running")
    args = parser.parse_args(argv)
    module, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"brezo.plans.{module}"), function)
    spark = (
        SparkSession.builder.appName(f"brezo {args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
