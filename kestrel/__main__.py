"""Run one job from the command line and show or write its result.

    python -m kestrel plans.flights.top_routes /data/tables
    python -m kestrel plans.calls.personalized_pagerank /data/tables --out /data/out/ppr --format parquet
"""

from __future__ import annotations

import argparse
import importlib
import logging


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kestrel", description="Run a kestrel job over a folder of Parquet tables.")
    parser.add_argument("job", help="module path and function under kestrel, e.g. plans.flights.top_routes")
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("kestrel").setLevel(logging.INFO)

    module_path, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"kestrel.{module_path}"), func)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kestrel {args.job}").getOrCreate()
    df = job(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
