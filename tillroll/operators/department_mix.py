"""Department spend mix: each customer's net spend split by product department.

Net lines carry only the item; the product hierarchy (item, subdepartment,
department) maps it to a department.  That map is one row per item, so it is
broadcast into the line scan when its checked size allows, and the join
stays map-side.  Spend is then aggregated per (customer_id, department) with
a partial aggregate before the shuffle, so even the anonymous id (often a
large share of all lines) reaches the exchange as one row per task and
department.  Shares need the customer's total: the window over customer_id
runs on the aggregated rows, at most one per department for each customer.

Counting receipts takes a row per receipt and department. In large tables the
lines are joined in partitions of bounded size that hold whole receipts, and
those rows are made right there, without a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.ratios import share_pct
from tillroll.functions.text import clean
from tillroll.operators.activity import from_cents, to_cents
from tillroll.operators.net_sales import bounded_broadcast, byte_sizes, receipt_key
from tillroll.sources.tables import SalesTables

DEPARTMENT_MIX_COLUMNS = (
    "customer_id", "department_id", "department_name", "spend", "lines", "receipts",
    "spend_share_pct",
)


def item_departments(tables: SalesTables) -> DataFrame:
    """item_id -> department_id, department_name (trailing spaces removed)."""
    return (tables.items.where(F.col("item_id").isNotNull())
            .select("item_id", "subdepartment_id")
            .join(tables.subdepartments.select("subdepartment_id", "department_id"),
                  "subdepartment_id")
            .join(tables.departments.select("department_id",
                                            clean("department_name").alias("department_name")),
                  "department_id")
            .select("item_id", "department_id", "department_name"))


def department_spend_mix(lines: DataFrame, tables: SalesTables, whole_receipts: bool = False) -> DataFrame:
    """Per customer and department: net spend, lines, receipts and share of the customer's spend.

    ``lines`` are net sales lines; every one of them sells merchandise whose
    department exists, so each line lands in exactly one department.  The
    anonymous id ('') and a NULL id are kept as their own customers.
    Receipts count distinct (trx_key, date_id) pairs within the department.
    ``whole_receipts`` says that ``lines`` were joined in ``receipt_parts``.
    """
    depts = item_departments(tables)
    (size,) = byte_sizes([depts])
    per_dept = (lines.select("customer_id", "item_id", "trx_key", "date_id",
                             to_cents(F.col("amount")).alias("cents"))
                .join(bounded_broadcast(depts, size), "item_id")
                .groupBy("customer_id", "department_id", "department_name", *receipt_key(whole_receipts))
                .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("lines"))
                .groupBy("customer_id", "department_id", "department_name")
                .agg(F.sum("cents").alias("cents"), F.sum("lines").cast("long").alias("lines"),
                     F.count(F.lit(1)).alias("receipts")))
    total = F.sum("cents").over(Window.partitionBy("customer_id"))
    return per_dept.select(
        "customer_id", "department_id", "department_name",
        from_cents(F.col("cents")).alias("spend"), "lines", "receipts",
        share_pct(F.col("cents"), total).alias("spend_share_pct"))
