"""Data-quality audits of the raw sales tables.

Each audit is one or two aggregates over a raw table and returns a small
result; none of them collects rows to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.partitions import enough_parts
from tillroll.functions.text import clean


def duplicate_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (all columns, NULLs equal), copies and repeated rows of a table."""
    parts = enough_parts(df, df.count())
    rows = df.repartition(*parts, *df.columns) if parts else df
    counted = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("times"))
    return (counted
            .agg(F.sum("times").cast("long").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("times") > 1).alias("repeated_rows"))
            .select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("copies"), "repeated_rows"))


def sales_duplicate_audit(header: DataFrame, detail: DataFrame) -> DataFrame:
    return duplicate_profile(header, "sales_header").unionByName(
        duplicate_profile(detail, "sales_detail"))


def trx_key_reuse(header: DataFrame) -> DataFrame:
    """Receipt keys that occur on more than one business day."""
    return (header.groupBy("trx_key")
            .agg(F.count_distinct("date_id").alias("date_count"),
                 F.min("date_id").alias("first_date_id"),
                 F.max("date_id").alias("last_date_id"),
                 F.count(F.lit(1)).alias("header_rows"))
            .where(F.col("date_count") > 1))


def label_vocabulary_audit(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Every raw value of the flag and label columns, with its trimmed form and frequency."""
    sources = [(header, "sales_header.is_net_sales", "is_net_sales"),
               (detail, "sales_detail.is_net_sales", "is_net_sales"),
               (detail, "sales_detail.discount_type", "discount_type"),
               (detail, "sales_detail.price_type", "price_type")]
    parts = [df.groupBy(F.col(col).alias("raw_value"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("source_column"), "raw_value",
                     clean("raw_value").alias("trimmed_value"), "rows")
             for df, name, col in sources]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_date(date_id: str = "date_id"):
    return F.to_date(F.col(date_id).cast("string"), "yyyyMMdd")


def late_arrivals(detail: DataFrame) -> DataFrame:
    """Per business date: lines, lines loaded from the second day after, their amount, max delay."""
    day = business_date()
    late = F.col("loaded_at") >= F.date_add(day, 2).cast("timestamp_ntz")
    return (detail.groupBy("date_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(late).alias("late_lines"),
                 F.sum(F.when(late, F.col("amount")).otherwise(F.lit(0)))
                  .cast("decimal(28,2)").alias("late_amount"),
                 F.max(F.datediff(F.to_date("loaded_at"), day)).alias("max_delay_days")))
