"""Customers followed by the month of their first purchase.

Lines are summed once per customer and month; the rest works on those few rows.
A month in which nobody of a cohort bought still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import SummaryConfig
from tillroll.functions.text import is_identified
from tillroll.operators.activity import to_cents
from tillroll.operators.summary_sql import NET_SALES_LINES_SQL
from tillroll.sources.schemas import MONEY


def customer_cohort_retention(lines: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Per cohort and month: how many of its customers bought, their share of the cohort, and what they spent."""
    first_day = F.trunc("sale_date", "month")
    months = (lines.where(is_identified()).groupBy("customer_id", first_day.alias("activity_month"))
              .agg(F.sum(to_cents(F.col("amount"))).alias("cents"))
              .withColumn("cohort_month", F.min("activity_month").over(Window.partitionBy("customer_id"))))
    seen = months.groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active"), F.sum("cents").alias("cents"))
    cohort = Window.partitionBy("cohort_month")
    # The cohort's first month holds every customer of it; its row is spread over all months up to the last one.
    last_month = F.lit(cfg.window_end.replace(day=1))
    whole = F.max(F.when(F.col("activity_month") == F.col("cohort_month"), F.col("active"))).over(cohort)
    is_first = F.col("activity_month") == F.col("cohort_month")
    to_fill = F.when(is_first, F.sequence("cohort_month", last_month, F.expr("interval 1 month"))).otherwise(F.array("activity_month"))
    filled = (seen.withColumn("cohort_customers", whole).withColumn("own_month", F.col("activity_month"))
              .withColumn("activity_month", F.explode(to_fill)))
    own = F.col("own_month") == F.col("activity_month")
    active = F.sum(F.when(own, F.col("active")).otherwise(0))
    return (filled.groupBy("cohort_month", "activity_month", "cohort_customers")
            .agg(active.alias("active_customers"), F.sum(F.when(own, F.col("cents")).otherwise(0)).alias("cents"))
            .select("cohort_month", "activity_month",
                    F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_customers", "active_customers",
                    (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
                    (F.col("cents").cast("decimal(36,0)") / 100).cast(MONEY).alias("spend")))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT *, date_trunc('month', sale_date)::DATE AS m FROM ({NET_SALES_LINES_SQL}) x
           WHERE customer_id IS NOT NULL AND customer_id <> ''),
     c AS (SELECT customer_id, min(m) AS cohort_month FROM l GROUP BY customer_id),
     s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month),
     g AS (SELECT cohort_month, cohort_customers,
                  unnest(generate_series(cohort_month, DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS activity_month FROM s),
     a AS (SELECT cohort_month, m AS activity_month, count(DISTINCT customer_id) AS n, sum(amount) AS spend
           FROM l JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, activity_month,
       CAST(date_diff('month', cohort_month, activity_month) AS INTEGER) AS months_since, cohort_customers,
       coalesce(n, 0) AS active_customers, coalesce(n, 0) / CAST(cohort_customers AS DOUBLE) AS retention,
       CAST(coalesce(spend, 0) AS DECIMAL(38,2)) AS spend
FROM g LEFT JOIN a USING (cohort_month, activity_month)"""
