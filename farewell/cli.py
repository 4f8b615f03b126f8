"""Runs one job and writes its result, for use with spark-submit.

    spark-submit farewell/cli.py summary.season_summary INPUTS OUTPUT [--format parquet]
    spark-submit farewell/cli.py refresh INPUTS PUBLISH_BASE

A job is named as ``module.function`` under ``farewell.plans`` and is any
function of ``(spark, base_dir)``. ``refresh`` rebuilds and publishes the four
main outputs (see ``farewell.plans.outputs.refresh``).
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under farewell.plans, or 'refresh'")
    parser.add_argument("inputs", help="folder holding the input tables")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from pyspark.sql import SparkSession

    from farewell.plans.outputs import refresh
    from farewell.sources import write_csv, write_records

    spark = SparkSession.builder.appName(f"farewell {args.job}").getOrCreate()
    if args.job == "refresh":
        for name, rows in refresh(spark, args.inputs, args.output).items():
            print(f"{name}\t{rows}")
        return 0
    module, _, function = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"farewell.plans.{module}"), function)
    result = job(spark, args.inputs)
    if args.format == "csv":
        write_csv(result, args.output)
    elif args.format == "json":
        write_records(result, args.output)
    else:
        result.write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
