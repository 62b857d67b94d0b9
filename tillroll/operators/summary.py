"""The 32-column customer summary and its parts.

Identified customers (id neither NULL nor blank) get one row each; sales with
a blank id get one row per store name, with customer_id '' and the store as
main store; sales with a NULL id appear in no row.

Plan shape: both kinds of row come out of one aggregate over the activity
table, keyed by (customer_id, anonymous store), where the anonymous store is
the store name for blank ids and NULL otherwise.  The main store is chosen in
the same aggregate as the minimum of (-spend, store_name, discount_level), so
no window or join back is needed, and ties resolve to the smallest store name
and then the smallest level (NULL first).  Activity rows per customer are
bounded by stores x levels, so no group is large.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import ANONYMOUS_TYPE, MEMBER_TYPE, STAFF_TYPE, SummaryConfig
from tillroll.functions.dates import Periods
from tillroll.functions.ratios import growth, mean_gap, share_pct
from tillroll.functions.text import is_blank, is_identified
from tillroll.operators.activity import PERIOD_SPENDS, SPEND_BUCKETS
from tillroll.sources.schemas import MONEY, SUMMARY_COLUMNS

ROW_KEY = ("customer_id", "anonymous_store")
SUMMED_MONEY = ("total_spend", *SPEND_BUCKETS, *PERIOD_SPENDS)
SUMMED_COUNTS = ("total_visits", "last_3m_visits", "prior_3m_visits", "distinct_items")


def identified_activity(activity: DataFrame) -> DataFrame:
    return activity.where(is_identified("customer_id"))


def anonymous_activity(activity: DataFrame) -> DataFrame:
    return activity.where(is_blank("customer_id"))


def with_row_key(activity: DataFrame) -> DataFrame:
    """Activity rows that reach the summary, with their summary row key."""
    return (activity
            .where(F.col("customer_id").isNotNull())
            .withColumn("anonymous_store",
                        F.when(is_blank("customer_id"), F.col("store_name"))))


def _row_choice(spend: str) -> Column:
    return F.struct((-F.col(spend)).alias("neg_spend"), F.col("store_name"),
                    F.col("discount_level"))


def customer_totals(activity: DataFrame, cfg: SummaryConfig,
                    item_counts: DataFrame | None = None, as_of: str | None = None) -> DataFrame:
    """Sum activity into one row per summary key, choosing main store and type.

    ``item_counts`` (customer_id, anonymous_store, basket_diversity) replaces
    the summed per-group distinct items when given. ``as_of`` names a column that
    tells apart the activity of several dates; each then has its own rows.
    """
    keyed = with_row_key(activity)
    row_key = (*ROW_KEY, as_of) if as_of else ROW_KEY
    common = [
        F.min("first_visit").alias("first_visit"),
        F.max("last_visit").alias("last_visit"),
        *[F.sum(m).cast(MONEY).alias(m) for m in SUMMED_MONEY],
        *[F.sum(c).cast("long").alias(c) for c in SUMMED_COUNTS],
    ]
    if cfg.main_store_by == "store":
        per_store = (keyed.groupBy(*row_key, "store_name")
                     .agg(*common,
                          F.min(_row_choice("total_spend")).alias("row_choice")))
        totals = (per_store.groupBy(*row_key)
                  .agg(F.min("first_visit").alias("first_visit"),
                       F.max("last_visit").alias("last_visit"),
                       *[F.sum(m).cast(MONEY).alias(m) for m in SUMMED_MONEY],
                       *[F.sum(c).cast("long").alias(c) for c in SUMMED_COUNTS],
                       F.min("row_choice").alias("row_choice"),
                       F.min(F.struct((-F.col("total_spend")).alias("neg_spend"),
                                      F.col("store_name"))).alias("store_choice")))
        chosen_store = F.col("store_choice.store_name")
    else:
        totals = keyed.groupBy(*row_key).agg(
            *common, F.min(_row_choice("total_spend")).alias("row_choice"))
        chosen_store = F.col("row_choice.store_name")

    level = F.col("row_choice.discount_level")
    anonymous = F.col("anonymous_store").isNotNull()
    totals = (totals
              .withColumn("main_store", F.when(anonymous, F.col("anonymous_store"))
                          .otherwise(chosen_store))
              .withColumn("discount_level", F.when(~anonymous, level))
              .withColumn("customer_type",
                          F.when(anonymous, F.lit(ANONYMOUS_TYPE))
                           .when(level == 0, F.lit(MEMBER_TYPE))
                           .otherwise(F.lit(STAFF_TYPE)))
              .withColumn("basket_diversity", F.col("distinct_items")))
    if item_counts is not None:
        totals = (totals.drop("basket_diversity")
                  .join(item_counts,
                        (totals["customer_id"] == item_counts["customer_id"])
                        & totals["anonymous_store"].eqNullSafe(item_counts["anonymous_store"]))
                  .drop(item_counts["customer_id"]).drop(item_counts["anonymous_store"]))
    return totals


def distinct_item_counts(lines: DataFrame) -> DataFrame:
    """Distinct items per summary row key, counted over net lines."""
    keyed = (lines.where(F.col("customer_id").isNotNull())
             .withColumn("anonymous_store",
                         F.when(is_blank("customer_id"), F.col("store_name"))))
    return (keyed.select(*ROW_KEY, "item_id").distinct()
            .groupBy(*ROW_KEY).agg(F.count(F.lit(1)).alias("basket_diversity")))


def summary_metrics(totals: DataFrame, cfg: SummaryConfig, as_of: str | None = None) -> DataFrame:
    """Derive the 32 summary columns from summed totals, as of the dates in the column ``as_of`` (kept) if given."""
    periods = Periods.from_as_of(cfg.resolved().as_of)

    def days_since(visit: str) -> Column:
        return F.datediff(F.col(as_of), F.col(visit)) if as_of else periods.days_to_as_of(F.col(visit))

    truncate = cfg.integer_division
    total, visits = F.col("total_spend"), F.col("total_visits")
    tenure = F.datediff(F.col("last_visit"), F.col("first_visit"))
    cols = {
        "customer_id": F.col("customer_id"),
        "main_store": F.col("main_store"),
        "customer_type": F.col("customer_type"),
        "total_spend": total,
        "total_visits": visits,
        "full_price_spend": F.col("full_price_spend"),
        "full_price_pct": share_pct(F.col("full_price_spend"), total),
        "senior_spend": F.col("senior_spend"),
        "senior_pct": share_pct(F.col("senior_spend"), total),
        "loyalty_spend": F.col("loyalty_spend"),
        "loyalty_pct": share_pct(F.col("loyalty_spend"), total),
        "other_discount_spend": F.col("other_discount_spend"),
        "other_discount_pct": share_pct(F.col("other_discount_spend"), total),
        "sale_price_spend": F.col("sale_price_spend"),
        "sale_price_pct": share_pct(F.col("sale_price_spend"), total),
        "last_visit": F.col("last_visit"),
        "days_since_last_visit": days_since("last_visit"),
        "first_visit": F.col("first_visit"),
        "days_since_first_visit": days_since("first_visit"),
        "tenure_days": tenure,
        "avg_days_between_visits": mean_gap(tenure, visits, truncate=truncate),
        "avg_spend_per_visit": F.try_divide(total.cast("double"), visits.cast("double")),
        "basket_diversity": F.col("basket_diversity").cast("long"),
        "last_3m_spend": F.col("last_3m_spend"),
        "prior_3m_spend": F.col("prior_3m_spend"),
        "last_6m_spend": F.col("last_6m_spend"),
        "prior_6m_spend": F.col("prior_6m_spend"),
        "last_3m_visits": F.col("last_3m_visits"),
        "prior_3m_visits": F.col("prior_3m_visits"),
        "spend_growth_3m": growth(F.col("last_3m_spend"), F.col("prior_3m_spend")),
        "spend_growth_6m": growth(F.col("last_6m_spend"), F.col("prior_6m_spend")),
        "visit_growth_3m": growth(F.col("last_3m_visits"), F.col("prior_3m_visits"),
                                  truncate=truncate),
    }
    assert tuple(cols) == SUMMARY_COLUMNS
    return totals.select(*[c.alias(n) for n, c in cols.items()], *([as_of] if as_of else []))


def item_counts_from_keyed(keyed: DataFrame) -> DataFrame:
    """Distinct items per summary row key, from the keyed item rows of the activity step."""
    items = (keyed.where(F.col("kind") == F.lit(1))
             .select("customer_id", "store_name", F.col("key").alias("item_id")))
    return distinct_item_counts(items)


def customer_summary_rows(activity: DataFrame, cfg: SummaryConfig,
                          lines: DataFrame | None = None,
                          item_counts: DataFrame | None = None, as_of: str | None = None) -> DataFrame:
    """All summary rows (identified and anonymous), unordered; for each date in the column ``as_of`` if given.

    With ``cfg.diversity == 'distinct'`` the distinct items per row come from
    ``item_counts`` if given, else from the net sales ``lines``.
    """
    if cfg.diversity == "distinct" and item_counts is None:
        if lines is None:
            raise ValueError("distinct basket diversity needs item counts or net sales lines")
        item_counts = distinct_item_counts(lines)
    elif cfg.diversity != "distinct":
        item_counts = None
    return summary_metrics(customer_totals(activity, cfg, item_counts, as_of), cfg, as_of)


def order_summary(summary: DataFrame) -> DataFrame:
    """Delivery order: largest spend first; ties by id and store for a stable order."""
    return summary.orderBy(F.desc_nulls_last("total_spend"), F.asc("customer_id"),
                           F.asc("main_store"))


def identified_rows(summary: DataFrame) -> DataFrame:
    return summary.where(is_identified("customer_id"))


def anonymous_rows(summary: DataFrame) -> DataFrame:
    return summary.where(is_blank("customer_id"))


# --- parts of the summary, each per identified customer ---------------------

def identified_totals(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    return summary_metrics(customer_totals(identified_activity(activity), cfg), cfg)


def period_activity(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    return identified_totals(activity, cfg).select(
        "customer_id", *PERIOD_SPENDS, "last_3m_visits", "prior_3m_visits")


def spend_mix(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    return identified_totals(activity, cfg).select(
        "customer_id", "total_spend", "full_price_spend", "full_price_pct", "senior_spend",
        "senior_pct", "loyalty_spend", "loyalty_pct", "other_discount_spend",
        "other_discount_pct", "sale_price_spend", "sale_price_pct")


def visit_patterns(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    return identified_totals(activity, cfg).select(
        "customer_id", "total_visits", "first_visit", "last_visit", "days_since_last_visit",
        "days_since_first_visit", "tenure_days", "avg_days_between_visits",
        "avg_spend_per_visit", "basket_diversity")


def growth_ratios(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    return identified_totals(activity, cfg).select(
        "customer_id", "spend_growth_3m", "spend_growth_6m", "visit_growth_3m")


def main_store(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Per identified customer, the top store-and-level row and the type it implies."""
    return (customer_totals(identified_activity(activity), cfg)
            .select("customer_id", "main_store", "discount_level", "customer_type"))


def main_store_by_store_total(activity: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Per identified customer, the store with the largest spend over all levels."""
    totals = customer_totals(identified_activity(activity), replace(cfg, main_store_by="store"))
    return totals.select("customer_id", "main_store",
                         (-F.col("store_choice.neg_spend")).cast(MONEY).alias("store_spend"),
                         "customer_type")


def store_ranking(activity: DataFrame) -> DataFrame:
    """Number each identified customer's activity rows by descending spend."""
    w = Window.partitionBy("customer_id").orderBy(
        F.desc("total_spend"), F.asc("store_name"), F.asc_nulls_first("discount_level"))
    return (identified_activity(activity)
            .select("customer_id", "discount_level", "store_name", "total_spend",
                    F.row_number().over(w).alias("store_rank")))


def customer_spread(activity: DataFrame) -> DataFrame:
    """How many store names and discount levels each identified customer's activity spans."""
    return (identified_activity(activity)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("activity_rows"),
                 F.count_distinct("store_name").alias("store_names"),
                 F.count_distinct(F.coalesce(F.col("discount_level").cast("string"),
                                             F.lit("NULL"))).alias("discount_levels")))
