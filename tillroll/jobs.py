"""Jobs over catalog tables, with their parameters set at start.

    python -m tillroll.jobs summary --database pos --start 2024-01-01 --end 2025-03-31 --save-as marts.customers
    python -m tillroll.jobs segments --database pos --clusters 5 --seed 42 --show 20
    python -m tillroll.jobs store-sales-bridge --table sales_header=pos.receipts --database pos \\
        --base 2024-01-01 2024-03-31 --current 2025-01-01 2025-03-31 --exclude-items 29084 6417

Every input table is ``{database}.{table}`` unless ``--table`` names another.
"""

from __future__ import annotations

import argparse
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import SegmentConfig, SummaryConfig
from tillroll.operators.store_bridge import BridgeConfig, store_sales_bridge
from tillroll.operators.summary import order_summary
from tillroll.plans.segment_job import run_segmentation
from tillroll.plans.summary_job import run_summary
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import TABLE_ORDER, SalesTables, read_named_tables


def parser() -> argparse.ArgumentParser:
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--database", default="default", help="database of the input tables")
    tables.add_argument("--table", action="append", default=[], metavar="TABLE=NAME", help="another catalog name for one input table")
    tables.add_argument("--exclude-items", nargs="*", type=int, default=SummaryConfig.excluded_items, help="item ids that are not merchandise")
    tables.add_argument("--show", type=int, default=20, help="rows to print")
    tables.add_argument("--save-as", metavar="NAME", help="write the result to this new catalog table")

    window = argparse.ArgumentParser(add_help=False)
    window.add_argument("--start", type=date.fromisoformat, default=SummaryConfig.window_start, help="first sale date")
    window.add_argument("--end", type=date.fromisoformat, default=SummaryConfig.window_end, help="last sale date")
    window.add_argument("--as-of", type=datetime.fromisoformat, help="clock of the run; now if not given")

    out = argparse.ArgumentParser(prog="tillroll.jobs", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = out.add_subparsers(dest="job", required=True)
    jobs.add_parser("summary", parents=[tables, window])
    segments = jobs.add_parser("segments", parents=[tables, window])
    segments.add_argument("--clusters", type=int, default=SegmentConfig.k)
    segments.add_argument("--seed", type=int, default=SegmentConfig.seed)
    bridge = jobs.add_parser("store-sales-bridge", parents=[tables])
    for name in ("base", "current"):
        bridge.add_argument(f"--{name}", nargs=2, type=date.fromisoformat, default=getattr(BridgeConfig, name), metavar=("FIRST", "LAST"))
    return out


def run(args: argparse.Namespace, tables: SalesTables) -> DataFrame:
    excluded = tuple(args.exclude_items)
    if args.job == "store-sales-bridge":
        return store_sales_bridge(tables, BridgeConfig(tuple(args.base), tuple(args.current), excluded))
    cfg = SummaryConfig(args.start, args.end, excluded, args.as_of).resolved()
    store = TableStore.for_run(tables.header.sparkSession, args.job, args.database, args.table, cfg)
    summary = run_summary(tables, cfg, store).summary
    if args.job == "summary":
        return order_summary(summary)
    return run_segmentation(summary, SegmentConfig(k=args.clusters, seed=args.seed), store).segments


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    names = {name: f"{args.database}.{name}" for name in TABLE_ORDER}
    for given in args.table:
        table, _, name = given.partition("=")
        if table not in names or not name:
            raise SystemExit(f"--table takes TABLE=NAME with one of {', '.join(TABLE_ORDER)}, not {given!r}")
        names[table] = name
    spark = SparkSession.builder.appName(f"tillroll {args.job}").getOrCreate()
    result = run(args, read_named_tables(spark, names))
    if args.save_as:
        result.write.saveAsTable(args.save_as)
        result = spark.table(args.save_as)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
