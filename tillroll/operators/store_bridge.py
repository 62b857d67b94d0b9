"""Why a store's sales changed between two periods: customers lost, won and kept.

Only receipts and lines dated in either period are read. They are summed once per
store and customer, and each customer's two sums decide where the change belongs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import NON_MERCHANDISE_ITEMS, SummaryConfig
from tillroll.functions.text import is_identified
from tillroll.operators.activity import to_cents
from tillroll.operators.net_sales import net_sales_lines
from tillroll.operators.summary_sql import net_sales_lines_sql
from tillroll.sources.schemas import MONEY
from tillroll.sources.tables import SalesTables


@dataclass(frozen=True)
class BridgeConfig:
    """The two periods compared, each with its first and last day, and the items that are not merchandise."""

    base: tuple[date, date] = (date(2024, 1, 1), date(2024, 3, 31))
    current: tuple[date, date] = (date(2025, 1, 1), date(2025, 3, 31))
    excluded_items: tuple[int, ...] = NON_MERCHANDISE_ITEMS

    def __post_init__(self) -> None:
        if self.base[0] > self.base[1] or self.current[0] > self.current[1]:
            raise ValueError("a period must not end before it starts")
        if self.base[1] >= self.current[0]:
            raise ValueError("the base period must end before the current one starts")


def store_sales_bridge(tables: SalesTables, cfg: BridgeConfig = BridgeConfig()) -> DataFrame:
    """Per store name: spend in both periods and the parts of its change, which add up to it."""
    calendar = tables.calendar.where(reduce(or_, [F.col("calendar_date").between(*map(F.lit, p)) for p in (cfg.base, cfg.current)]))
    # The gap between the periods is left out of the scans by its ids in the calendar.
    gap = tables.calendar.where((F.col("calendar_date") > F.lit(cfg.base[1])) & (F.col("calendar_date") < F.lit(cfg.current[0])))
    low, high = gap.agg(F.min("date_id"), F.max("date_id")).first()
    in_period = F.lit(True) if low is None else (F.col("date_id") < low) | (F.col("date_id") > high)
    wanted = replace(tables.with_facts(tables.header.where(in_period), tables.detail.where(in_period)), calendar=calendar)
    lines = net_sales_lines(wanted, SummaryConfig(window_start=cfg.base[0], window_end=cfg.current[1], excluded_items=cfg.excluded_items))

    is_base = F.col("sale_date") <= F.lit(cfg.base[1])
    cents = to_cents(F.col("amount"))
    customer = F.when(is_identified(), F.col("customer_id"))
    spent = lines.groupBy("store_name", customer.alias("customer")).agg(
        F.sum(F.when(is_base, cents).otherwise(0)).alias("base"), F.sum(F.when(is_base, 0).otherwise(cents)).alias("current"),
        F.max(is_base).alias("came_before"), F.max(~is_base).alias("came_after"))
    known, change = F.col("customer").isNotNull(), F.col("current") - F.col("base")
    parts = {
        "base_spend": F.col("base"), "current_spend": F.col("current"),
        "lost_change": F.when(known & ~F.col("came_after"), change),
        "new_change": F.when(known & ~F.col("came_before"), change),
        "returning_change": F.when(known & F.col("came_before") & F.col("came_after"), change),
        "unidentified_change": F.when(~known, change),
    }
    money = lambda c: (F.coalesce(F.sum(c), F.lit(0)).cast("decimal(36,0)") / 100).cast(MONEY)
    return spent.groupBy("store_name").agg(*[money(c).alias(name) for name, c in parts.items()])


STORE_SALES_BRIDGE_SQL = f"""
WITH l AS (SELECT store_name, CASE WHEN customer_id <> '' THEN customer_id END AS c, amount, sale_date <= DATE '2024-03-31' AS b
           FROM ({net_sales_lines_sql()}) x
           WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' OR sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'),
     s AS (SELECT store_name, c, coalesce(sum(amount) FILTER (WHERE b), 0) AS base, coalesce(sum(amount) FILTER (WHERE NOT b), 0) AS cur,
                  bool_or(b) AS before, bool_or(NOT b) AS after FROM l GROUP BY store_name, c)
SELECT store_name, CAST(sum(base) AS DECIMAL(38,2)) AS base_spend, CAST(sum(cur) AS DECIMAL(38,2)) AS current_spend,
  CAST(coalesce(sum(-base) FILTER (WHERE c IS NOT NULL AND NOT after), 0) AS DECIMAL(38,2)) AS lost_change,
  CAST(coalesce(sum(cur) FILTER (WHERE c IS NOT NULL AND NOT before), 0) AS DECIMAL(38,2)) AS new_change,
  CAST(coalesce(sum(cur - base) FILTER (WHERE c IS NOT NULL AND before AND after), 0) AS DECIMAL(38,2)) AS returning_change,
  CAST(coalesce(sum(cur - base) FILTER (WHERE c IS NULL), 0) AS DECIMAL(38,2)) AS unidentified_change
FROM s GROUP BY store_name"""
