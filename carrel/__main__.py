"""Run one named job over a folder of tables.

``python -m carrel NAME ROOT [--show N]`` prints rows of a query;
``python -m carrel run_NAME ROOT TARGET`` runs a writing job into a new folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from carrel.plans import catalog, writers
from carrel.session import configure


def main() -> None:
    jobs, runs = catalog(), writers()
    parser = argparse.ArgumentParser(prog="python -m carrel")
    parser.add_argument("name", choices=sorted(jobs) + sorted(runs))
    parser.add_argument("root", help="folder holding the tables as NAME.parquet")
    parser.add_argument("target", nargs="?", help="new folder for a writing job's output")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args()
    spark = configure(SparkSession.builder.appName(f"carrel-{args.name}").getOrCreate())
    if args.name in runs:
        if not args.target:
            parser.error("a writing job needs a target folder")
        runs[args.name](spark, args.root, args.target)
    else:
        jobs[args.name](spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
