"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

SALES_TABLES = ("sales_header", "sales_detail", "fiscal_calendar", "stores", "item_detail",
                "subdepartment", "department")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SALES_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _sort_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        if v == 0:
            return (1, "0")
        mag = math.floor(math.log10(abs(v)))
        return (1, repr(round(v, 5 - mag)))
    if v is None:
        return (0, "")
    if isinstance(v, Decimal):
        return (1, str(v.quantize(Decimal("0.01"))))
    return (1, str(v))


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_sort_value(v) for v in r))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Spark rows equal DuckDB rows as multisets; doubles within a tolerance."""
    result = con.execute(sql)
    want_cols = [d[0] for d in result.description]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    want = sorted_rows(result.fetchall())
    got = sorted_rows(spark_df.collect())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(close(x, y, rel, abs_tol) for x, y in zip(g, w)), f"\nspark : {g}\nduckdb: {w}"
