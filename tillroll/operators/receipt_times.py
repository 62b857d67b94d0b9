"""What the time of day and the rhythm of purchases tell: busy hours, shared cards and items due again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_identified
from tillroll.operators.activity import to_cents
from tillroll.operators.summary_sql import NET_SALES_LINES_SQL
from tillroll.sources.schemas import MONEY

RECEIPT = ("trx_key", "date_id")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(36,0)") / 100).cast(MONEY)


def spend_by_hour(lines: DataFrame) -> DataFrame:
    """Net spend and receipts per store name and hour; ``lines`` carry their receipt's ``trx_time``."""
    return (lines.groupBy("store_name", F.hour("trx_time").alias("hour"), *RECEIPT).agg(F.sum(to_cents(F.col("amount"))).alias("cents"))
            .groupBy("store_name", "hour")
            .agg(_money(F.sum("cents")).alias("net_spend"), F.count(F.lit(1)).alias("receipts")))


def shared_cards(lines: DataFrame, minutes: int = 30) -> DataFrame:
    """Customers with receipts at different stores within ``minutes`` of each other, so likely several people.

    ``lines`` carry their receipt's ``trx_time``. Receipts are compared day by day, so that a
    card with very many is not one task's work; one near midnight also shows up in the day beside its own.
    """
    receipts = (lines.where(is_identified()).groupBy("customer_id", *RECEIPT)
                .agg(F.min("store_name").alias("store_name"), F.min("trx_time").alias("time"), F.sum(to_cents(F.col("amount"))).alias("cents")))
    seconds = F.unix_micros(F.col("time").cast("timestamp")) / 1_000_000
    reach = F.expr(f"interval {minutes} minutes")
    day = F.to_date("time")
    days = F.array_distinct(F.array(day, F.to_date(F.col("time") - reach), F.to_date(F.col("time") + reach)))
    shown = receipts.withColumn("seconds", seconds).withColumn("own_day", day).withColumn("day", F.explode(days))
    near = lambda *key: F.count(F.lit(1)).over(
        Window.partitionBy("customer_id", "day", *key).orderBy("seconds").rangeBetween(-60 * minutes, 60 * minutes))
    return (shown.withColumn("conflicts", near() > near("store_name")).where(F.col("day") == F.col("own_day"))
            .groupBy("customer_id", "store_name")
            .agg(F.count(F.lit(1)).alias("receipts"), F.count_if("conflicts").alias("conflicting"), F.sum("cents").alias("cents"))
            .groupBy("customer_id")
            .agg(F.sum("receipts").alias("receipts"), F.count(F.lit(1)).alias("store_names"),
                 F.sum("conflicting").alias("conflicting_receipts"), _money(F.sum("cents")).alias("total_spend"))
            .where(F.col("conflicting_receipts") > 0)
            .select("customer_id", "receipts", "store_names", "conflicting_receipts",
                    (F.col("conflicting_receipts") / F.col("receipts")).alias("conflict_share"), "total_spend"))


def repurchase_reminders(lines: DataFrame, as_of: date, least_days: int = 3) -> DataFrame:
    """Items that a customer bought on ``least_days`` days or more and has now gone without for a usual gap or longer."""
    gap = F.datediff("last_bought", "first_bought") / (F.col("purchase_days") - 1)
    return (lines.where(is_identified() & (F.col("amount") > 0)).select("customer_id", "item_id", "sale_date").distinct()
            .groupBy("customer_id", "item_id")
            .agg(F.count(F.lit(1)).alias("purchase_days"), F.min("sale_date").alias("first_bought"), F.max("sale_date").alias("last_bought"))
            .where(F.col("purchase_days") >= max(2, least_days))
            .withColumn("avg_gap_days", gap)
            .withColumn("gaps_passed", F.datediff(F.lit(as_of), "last_bought") / F.col("avg_gap_days"))
            .where(F.col("gaps_passed") >= 1)
            .select("customer_id", "item_id", "purchase_days", "last_bought", "avg_gap_days", "gaps_passed"))


_TIMED_LINES_SQL = NET_SALES_LINES_SQL.replace("d.trx_key, d.date_id,", "h.trx_time, d.trx_key, d.date_id,", 1)

SPEND_BY_HOUR_SQL = f"""
SELECT store_name, CAST(hour(trx_time) AS INTEGER) AS hour, CAST(sum(amount) AS DECIMAL(38,2)) AS net_spend,
       count(DISTINCT (trx_key, date_id)) AS receipts
FROM ({_TIMED_LINES_SQL}) l GROUP BY ALL"""

SHARED_CARDS_SQL = f"""
WITH r AS (SELECT customer_id, trx_key, date_id, min(store_name) AS s, min(trx_time) AS t, sum(amount) AS amount
           FROM ({_TIMED_LINES_SQL}) l WHERE customer_id <> '' GROUP BY ALL),
     c AS (SELECT *, EXISTS (SELECT 1 FROM r o WHERE o.customer_id = r.customer_id AND o.s <> r.s
                             AND o.t BETWEEN r.t - INTERVAL 30 MINUTE AND r.t + INTERVAL 30 MINUTE) AS hit FROM r)
SELECT customer_id, count(*) AS receipts, count(DISTINCT s) AS store_names, count(*) FILTER (WHERE hit) AS conflicting_receipts,
       count(*) FILTER (WHERE hit) / CAST(count(*) AS DOUBLE) AS conflict_share, CAST(sum(amount) AS DECIMAL(38,2)) AS total_spend
FROM c GROUP BY customer_id HAVING count(*) FILTER (WHERE hit) > 0"""

REPURCHASE_REMINDERS_SQL = f"""
WITH g AS (SELECT customer_id, item_id, count(DISTINCT sale_date) AS purchase_days, max(sale_date) AS last_bought,
                  date_diff('day', min(sale_date), max(sale_date)) / CAST(count(DISTINCT sale_date) - 1 AS DOUBLE) AS avg_gap_days
           FROM ({NET_SALES_LINES_SQL}) l WHERE customer_id <> '' AND amount > 0
           GROUP BY ALL HAVING count(DISTINCT sale_date) >= 3)
SELECT *, date_diff('day', last_bought, DATE '2025-04-01') / avg_gap_days AS gaps_passed FROM g
WHERE date_diff('day', last_bought, DATE '2025-04-01') / avg_gap_days >= 1"""
