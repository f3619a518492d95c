"""Command line: run a load or a query over a data folder.

    python -m pricebook full-load --data /shared/input --out /shared/pricebook
    python -m pricebook incremental-load --data /shared/input --out /shared/pricebook
    python -m pricebook query avg_price_per_store --data /shared/input --out /shared/reports/avg

The Spark session comes from the environment (``spark-submit`` settings or a
local session).  An incremental load merges into the price table of the last
load under ``--out`` (or, before any, the data folder's stored price table).
Query results are written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricebook import tables
from pricebook.plans import (
    cleaning_queries,
    dimension_queries,
    loads,
    merge_queries,
    observation_queries,
    price_queries,
)
from pricebook.plans.inputs import stored_side


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of ``(spark, data_dir)`` that only reads, by name."""
    found = {}
    for module in (price_queries, observation_queries, merge_queries, cleaning_queries, dimension_queries):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricebook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("full-load", "incremental-load"):
        p = sub.add_parser(command)
        p.add_argument("--data", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=True, help="shared output folder for tables and exports")
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(available_queries()))
    q.add_argument("--data", required=True)
    q.add_argument("--out", required=True, help="folder the result is written to as Parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pricebook {args.command}").getOrCreate()
    if args.command == "full-load":
        loads.full_load(
            spark, tables.snapshot_rows(spark, args.data), tables.drop_files(spark, args.data),
            tables.store_master(spark, args.data), tables.product_master(spark, args.data), args.out,
        )
    elif args.command == "incremental-load":
        # Merge into the price table of the last load under --out, or into the
        # data folder's stored price table before any load.
        stored = loads.current_prices_or(spark, args.out, stored_side(spark, args.data))
        loads.incremental_load(
            spark, stored, tables.snapshot_rows(spark, args.data), tables.drop_files(spark, args.data), args.out,
        )
    else:
        available_queries()[args.name](spark, args.data).write.mode("errorifexists").parquet(args.out)
