"""Reports over the customer summary, reconciliation totals and period diagnostics."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import SummaryConfig
from tillroll.functions.dates import Periods, shift_months
from tillroll.functions.text import is_identified
from tillroll.operators.activity import from_cents, to_cents
from tillroll.sources.schemas import MONEY


def top_spenders(identified: DataFrame, k: int = 100) -> DataFrame:
    """The k identified customers with the largest total spend, ranked 1..k.

    The limit is a distributed top-k (each task keeps its best k rows), so
    only k rows per task are merged.
    """
    top = (identified.orderBy(F.desc("total_spend"), F.asc("customer_id")).limit(k)
           .select("customer_id", "main_store", "customer_type", "total_spend", "total_visits"))
    w = Window.orderBy(F.desc("total_spend"), F.asc("customer_id"))
    return top.withColumn("spend_rank", F.row_number().over(w))


def customer_type_totals(summary: DataFrame) -> DataFrame:
    return summary.groupBy("customer_type").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        F.sum("total_spend").cast(MONEY).alias("total_spend"),
        F.sum("total_visits").cast("long").alias("total_visits"))


def main_store_totals(identified: DataFrame) -> DataFrame:
    return identified.groupBy("main_store").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast(MONEY).alias("total_spend"),
        F.sum("total_visits").cast("long").alias("total_visits"))


CONTROL_COLUMNS = ("net_lines", "blank_id_lines", "null_id_lines", "negative_lines",
                   "null_discount_type_lines", "cutoff_day_lines", "net_spend", "summary_spend",
                   "activity_rows", "identified_customers", "summary_rows")


def sales_control_totals(lines: DataFrame, activity: DataFrame, summary: DataFrame,
                         cfg: SummaryConfig) -> DataFrame:
    """One row of reconciliation totals over lines, activity and summary.

    The three aggregates are stacked and folded into one row, so no join is
    needed to put them side by side.
    """
    as_of = cfg.resolved().as_of
    cut_days = [shift_months(as_of, -n).date() for n in (3, 6, 12)]
    cid = F.col("customer_id")

    def blank(*names: str) -> list:
        return [F.lit(None).cast("long").alias(n) for n in names]

    line_part = lines.agg(
        F.count(F.lit(1)).alias("net_lines"),
        F.count_if(cid == "").alias("blank_id_lines"),
        F.count_if(cid.isNull()).alias("null_id_lines"),
        F.count_if(F.col("amount") < 0).alias("negative_lines"),
        F.count_if(F.col("discount_type").isNull()).alias("null_discount_type_lines"),
        F.count_if(F.col("sale_date").isin(*cut_days)).alias("cutoff_day_lines"),
        F.sum(to_cents(F.col("amount"))).alias("net_cents"),
        F.lit(None).cast("long").alias("summary_cents"),
        *blank("activity_rows", "identified_customers", "summary_rows"))
    activity_part = activity.agg(
        *blank("net_lines", "blank_id_lines", "null_id_lines", "negative_lines",
               "null_discount_type_lines", "cutoff_day_lines", "net_cents", "summary_cents"),
        F.count(F.lit(1)).alias("activity_rows"),
        *blank("identified_customers", "summary_rows"))
    summary_part = summary.agg(
        *blank("net_lines", "blank_id_lines", "null_id_lines", "negative_lines",
               "null_discount_type_lines", "cutoff_day_lines", "net_cents"),
        F.sum(to_cents(F.col("total_spend"))).alias("summary_cents"),
        F.lit(None).cast("long").alias("activity_rows"),
        F.count_if(is_identified("customer_id")).alias("identified_customers"),
        F.count(F.lit(1)).alias("summary_rows"))
    stacked = line_part.unionByName(activity_part).unionByName(summary_part)
    folded = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return folded.select(
        "net_lines", "blank_id_lines", "null_id_lines", "negative_lines",
        "null_discount_type_lines", "cutoff_day_lines",
        from_cents(F.col("net_cents")).alias("net_spend"),
        from_cents(F.col("summary_cents")).cast(MONEY).alias("summary_spend"),
        "activity_rows", "identified_customers", "summary_rows")


def date_period_buckets(calendar: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Which spend period each window day falls in, and its days to the as-of date."""
    periods = Periods.from_as_of(cfg.resolved().as_of)
    d = F.col("calendar_date")
    return (calendar
            .where(d.between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
            .select("date_id", "calendar_date",
                    periods.in_last_3m(d).alias("in_last_3m"),
                    periods.in_prior_3m(d).alias("in_prior_3m"),
                    periods.in_last_6m(d).alias("in_last_6m"),
                    periods.in_prior_6m(d).alias("in_prior_6m"),
                    periods.days_to_as_of(d).alias("days_to_as_of")))


def customer_sketches(lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Mergeable HLL sketches of receipts and items per identified customer.

    Sketches of separate loads combine with ``hll_union_agg``, so a refresh
    only sketches the new lines.  Small sets are held exactly by the sketch.
    """
    return (lines.where(is_identified("customer_id"))
            .groupBy("customer_id")
            .agg(F.hll_sketch_agg(F.col("trx_key"), lg_k).alias("visits_sketch"),
                 F.hll_sketch_agg(F.col("item_id"), lg_k).alias("items_sketch")))


def merge_sketches(*parts: DataFrame) -> DataFrame:
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    return both.groupBy("customer_id").agg(
        F.hll_union_agg("visits_sketch").alias("visits_sketch"),
        F.hll_union_agg("items_sketch").alias("items_sketch"))


def approx_counts(sketches: DataFrame) -> DataFrame:
    return sketches.select(
        "customer_id",
        F.greatest(F.hll_sketch_estimate("visits_sketch"), F.lit(1)).alias("visits_approx"),
        F.greatest(F.hll_sketch_estimate("items_sketch"), F.lit(1)).alias("items_approx"))
