"""Store-level reports over net sales lines.

Receipts are grouped by a key of their own, not by the columns of the join below.
Spark can then split a receipt key that holds many lines in that join; partial
sums go into the extra shuffle, at most one row per receipt and task. Large
tables without such a key are joined and grouped in the same small partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import SummaryConfig
from tillroll.functions.dates import Periods
from tillroll.functions.ratios import growth, share_pct
from tillroll.functions.text import is_identified
from tillroll.operators.activity import bucket_conditions, period_conditions, from_cents, to_cents
from tillroll.operators.net_sales import receipt_key

MONEY28 = "decimal(28,2)"


def _cents_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("cents")).otherwise(F.lit(0)))


def store_spend_split(lines: DataFrame, whole_receipts: bool = False) -> DataFrame:
    """Net spend per store split by identified, anonymous and NULL ids, with receipts and lines.

    ``whole_receipts`` says that ``lines`` were joined in ``receipt_parts``.
    """
    cid = F.col("customer_id")
    per_receipt = (lines.withColumn("cents", to_cents(F.col("amount")))
                   .groupBy("store_name", *receipt_key(whole_receipts))
                   .agg(_cents_if(is_identified("customer_id")).alias("identified"),
                        _cents_if(cid == "").alias("anonymous"),
                        _cents_if(cid.isNull()).alias("null_id"),
                        F.count(F.lit(1)).alias("lines")))
    return (per_receipt.groupBy("store_name")
            .agg(from_cents(F.sum("identified")).alias("identified_spend"),
                 from_cents(F.sum("anonymous")).alias("anonymous_spend"),
                 from_cents(F.sum("null_id")).alias("null_id_spend"),
                 F.count(F.lit(1)).alias("receipts"),
                 F.sum("lines").cast("long").alias("lines")))


def store_discount_mix(lines: DataFrame) -> DataFrame:
    """Net spend per store by discount bucket, with the full-price share."""
    buckets = bucket_conditions()
    order = ("full_price_spend", "loyalty_spend", "senior_spend", "other_discount_spend",
             "sale_price_spend")
    agg = (lines.withColumn("cents", to_cents(F.col("amount")))
           .groupBy("store_name")
           .agg(from_cents(F.sum("cents")).alias("total_spend"),
                *[from_cents(_cents_if(buckets[b])).alias(b) for b in order]))
    return agg.withColumn("full_price_pct", share_pct(F.col("full_price_spend"),
                                                      F.col("total_spend")))


def store_period_growth(lines: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Spend per store in the four periods and the growth between them."""
    periods = period_conditions(Periods.from_as_of(cfg.resolved().as_of))
    agg = (lines.withColumn("cents", to_cents(F.col("amount")))
           .groupBy("store_name")
           .agg(*[from_cents(_cents_if(c)).alias(name) for name, c in periods.items()]))
    return agg.select("store_name", "last_3m_spend", "prior_3m_spend", "last_6m_spend",
                      "prior_6m_spend",
                      growth(F.col("last_3m_spend"), F.col("prior_3m_spend")).alias("spend_growth_3m"),
                      growth(F.col("last_6m_spend"), F.col("prior_6m_spend")).alias("spend_growth_6m"))


def store_reach_approx(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct identified customers per store (HLL sketch), exact anonymous lines."""
    ident = is_identified("customer_id")
    return (lines.groupBy("store_name")
            .agg(F.hll_sketch_agg(F.when(ident, F.col("customer_id")), lg_k).alias("sketch"),
                 F.count_if(F.col("customer_id") == "").alias("anonymous_lines"))
            .select("store_name",
                    F.hll_sketch_estimate("sketch").alias("customers_approx"),
                    "anonymous_lines"))
