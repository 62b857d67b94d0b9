"""Command line: run one ready-made query over a folder of tables.

    python -m tillroll QUERY ROOT [--show N] [--csv FOLDER] [--parquet FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tillroll.plans import queries


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
                   and getattr(getattr(queries, n), "__module__", "") == queries.__name__
                   and n not in ("summary_store",))
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument("query", choices=names)
    parser.add_argument("root", help="folder holding {table}.parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--csv", help="write the result as CSV into this new folder")
    parser.add_argument("--parquet", help="write the result as Parquet into this new folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillroll {args.query}").getOrCreate()
    df = getattr(queries, args.query)(spark, args.root)
    if args.show:
        df.show(args.show, truncate=False)
    if args.csv:
        from tillroll.sources.csv_files import write_csv
        write_csv(df, args.csv)
    if args.parquet:
        df.write.mode("errorifexists").parquet(args.parquet)
    if not (args.show or args.csv or args.parquet):
        print(df.count())


if __name__ == "__main__":
    main()
