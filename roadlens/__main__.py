"""Command line: run the batch, or one query and write its result.

    python -m roadlens stage --tables /data/extract --out /data/staged
    python -m roadlens batch --tables /data/extract --out /data/results [--format csv]
    python -m roadlens query top_alcohol_zips --tables /data/extract --out /data/zips [--format parquet]
    python -m roadlens explain top_speeding_makes --tables /data/staged
    python -m roadlens list

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadlens import runners, steps
from roadlens.plans import batch
from roadlens.plans.quality import load_summary
from roadlens.sources.sinks import write_table
from roadlens.sources.tables import distinct_rows, read_extract, stage_tables


def available_queries() -> dict:
    """Every ``(spark, root)`` query of the library, by name."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(runners, inspect.isfunction)
        if fn.__module__ == runners.__name__ and not name.startswith("_")
    }
    found.update({name: fn for name, (fn, _) in steps.STEPS.items()})
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlens", description="Crash-records analytics on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)
    run_batch = commands.add_parser("batch", help="run the ten analyses and write each to its own folder")
    run_batch.add_argument("--tables", required=True, help="folder holding <table>.<format> for each table")
    run_batch.add_argument("--input-format", default="parquet", help="parquet, csv, ..., or zip for archives of CSV files")
    run_batch.add_argument("--out", required=True, help="output root; one folder per analysis")
    run_batch.add_argument("--format", default="csv", help="output format (csv, parquet, orc, json)")
    one = commands.add_parser("query", help="run one query and write its result")
    one.add_argument("name")
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--format", default="csv")
    stage = commands.add_parser("stage", help="check and de-duplicate the six tables once, for later queries")
    stage.add_argument("--tables", required=True)
    stage.add_argument("--input-format", default="parquet", help="parquet, csv, ..., or zip for archives of CSV files")
    stage.add_argument("--out", required=True, help="folder for <table>.parquet; point queries' --tables here")
    plan = commands.add_parser("explain", help="print a query's formatted physical plan without running it")
    plan.add_argument("name")
    plan.add_argument("--tables", required=True)
    commands.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_queries())))
        return
    spark = SparkSession.builder.appName(f"roadlens-{args.command}").getOrCreate()
    if args.command == "stage":
        raw = read_extract(spark, args.tables, fmt=args.input_format)
        staged = stage_tables(spark, {name: distinct_rows(df) for name, df in raw.items()}, args.out)
        load_summary(raw, staged).show(truncate=False)
    elif args.command == "batch":
        tables = read_extract(spark, args.tables, fmt=args.input_format)
        batch.crash_batch_run(spark, tables, args.out, fmt=args.format).show(truncate=False)
    else:
        queries = available_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'roadlens list'")
        result = queries[args.name](spark, args.tables)
        if args.command == "explain":
            result.explain("formatted")
        else:
            write_table(result, args.out, args.format)


if __name__ == "__main__":
    main()
