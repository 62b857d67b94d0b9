"""Customer activity: net sales lines aggregated per customer, level and store.

One row per (customer_id, discount_level, store_name); NULL and blank ids and
NULL levels form their own groups.  The measures are first and last visit,
distinct receipts (visits), spend, spend and visits in four periods before
the as-of clock, distinct items, and spend in five discount buckets.

Plan shape.  Counting several distinct values in one aggregate makes Spark
copy each line once per distinct expression (five copies here).  Instead each
line is emitted twice, once keyed by its receipt and once by its item, and a
first aggregate per (group, kind, key) yields one row per receipt (with its
dates, spends and period flags) and one row per distinct item.  A second
aggregate per group then counts and sums those rows.  The join output is
already clustered by receipt, so receipt rows collapse before the shuffle,
and both aggregates combine partial rows map-side: a hot group (all
anonymous sales at one store, or one item on a tenth of all lines) sends at
most one row per map task for each of its keys, and no task ever holds a
whole group.  The lines are read once; the join is not repeated.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import LOYALTY_DISCOUNT, NO_DISCOUNT, REGULAR_PRICE, SENIOR_DISCOUNT, SummaryConfig
from tillroll.functions.dates import Periods
from tillroll.functions.partitions import enough_parts
from tillroll.functions.text import is_identified
from tillroll.sources.schemas import ACTIVITY_MONEY

GROUP = ("customer_id", "discount_level", "store_name")

SPEND_BUCKETS = ("full_price_spend", "loyalty_spend", "senior_spend",
                 "other_discount_spend", "sale_price_spend")
PERIOD_SPENDS = ("last_3m_spend", "prior_3m_spend", "last_6m_spend", "prior_6m_spend")

ACTIVITY_COLUMNS = (
    "customer_id", "discount_level", "store_name", "first_visit", "last_visit",
    "total_visits", "total_spend", "last_3m_spend", "prior_3m_spend", "last_6m_spend",
    "prior_6m_spend", "last_3m_visits", "prior_3m_visits", "distinct_items",
    "full_price_spend", "loyalty_spend", "senior_spend", "other_discount_spend",
    "sale_price_spend",
)


def bucket_conditions() -> dict[str, Column]:
    """Discount buckets of a line; NULL discount types fall in no bucket."""
    dt, pt = F.col("discount_type"), F.col("price_type")
    return {
        "full_price_spend": (dt == NO_DISCOUNT) & (pt == REGULAR_PRICE),
        "loyalty_spend": dt == LOYALTY_DISCOUNT,
        "senior_spend": dt == SENIOR_DISCOUNT,
        "other_discount_spend": ~dt.isin(NO_DISCOUNT, LOYALTY_DISCOUNT, SENIOR_DISCOUNT),
        "sale_price_spend": (dt == NO_DISCOUNT) & (pt != REGULAR_PRICE),
    }


def period_conditions(periods: Periods) -> dict[str, Column]:
    d = F.col("sale_date")
    return {
        "last_3m_spend": periods.in_last_3m(d),
        "prior_3m_spend": periods.in_prior_3m(d),
        "last_6m_spend": periods.in_last_6m(d),
        "prior_6m_spend": periods.in_prior_6m(d),
    }


def sum_if(cond: Column, value: str = "amount") -> Column:
    """Sum of ``value`` where ``cond`` holds; 0 when it never does (NULL counts as false)."""
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def to_cents(amount: Column) -> Column:
    """Money as exact whole cents.  Long sums are far cheaper than wide-decimal
    sums and stay exact; an overflow raises instead of wrapping under ANSI mode."""
    return (amount * F.lit(100)).cast("long")


def from_cents(cents: Column) -> Column:
    # Multiplied, not divided: wide decimals divide several times slower.
    return (cents.cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(ACTIVITY_MONEY)


RECEIPT, ITEM = 0, 1


def keyed_rows(lines: DataFrame) -> DataFrame:
    """Each line twice: kind 0 keyed by trx_key, kind 1 keyed by item_id."""
    keys = F.array(F.struct(F.lit(RECEIPT).alias("kind"), F.col("trx_key").alias("key")),
                   F.struct(F.lit(ITEM).alias("kind"), F.col("item_id").alias("key")))
    return (lines.select(*GROUP, "sale_date", to_cents(F.col("amount")).alias("cents"),
                         "discount_type", "price_type", F.inline(keys)))


def receipt_and_item_rows(lines: DataFrame, periods: Periods) -> DataFrame:
    """One row per (group, receipt) with its measures, and one per (group, distinct item)."""
    conds = {**period_conditions(periods), **bucket_conditions()}
    d = F.col("sale_date")
    return (keyed_rows(lines)
            .groupBy(*GROUP, "kind", "key")
            .agg(F.min("sale_date").alias("first_visit"),
                 F.max("sale_date").alias("last_visit"),
                 F.sum("cents").alias("total_spend"),
                 *[sum_if(c, "cents").alias(name) for name, c in conds.items()],
                 F.max(periods.in_last_3m(d).cast("int")).alias("last_3m_visits"),
                 F.max(periods.in_prior_3m(d).cast("int")).alias("prior_3m_visits")))


# Partitions over which the rows of each blank or NULL customer id are spread.
ANONYMOUS_PARTS = 64


def gathered(rows: DataFrame, key: str, count: int = 0) -> DataFrame:
    """The rows with each identified customer's in one partition, so that later groupings need no further shuffle.

    Rows without a customer may be a large share of the table. They are spread by ``key``; their
    ``part`` (0 for identified customers) belongs in the groupings. ``count`` is the number of rows at most, if known.
    """
    part = F.when(is_identified("customer_id"), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(ANONYMOUS_PARTS)).cast("int"))
    return rows.withColumn("part", part).repartition(*enough_parts(rows, count), "customer_id", "part")


def activity_from_keyed(rows: DataFrame, more: tuple[Column, ...] = ()) -> DataFrame:
    """Count and sum keyed rows into one activity row per group, with ``more`` aggregates."""
    receipt = F.col("kind") == RECEIPT

    def over_receipts(c: str) -> Column:
        return F.sum(F.when(receipt, F.col(c)))

    money = ("total_spend", *PERIOD_SPENDS, *SPEND_BUCKETS)
    found = (rows
            .groupBy(*GROUP)
            .agg(F.min("first_visit").alias("first_visit"),
                 F.max("last_visit").alias("last_visit"),
                 F.count_if(receipt).alias("total_visits"),
                 *[from_cents(over_receipts(m)).alias(m) for m in money],
                 over_receipts("last_3m_visits").cast("long").alias("last_3m_visits"),
                 over_receipts("prior_3m_visits").cast("long").alias("prior_3m_visits"),
                 F.count_if(~receipt).alias("distinct_items"), *more))
    return found.select(*ACTIVITY_COLUMNS, *found.columns[len(ACTIVITY_COLUMNS):])


def customer_store_activity(lines: DataFrame, cfg: SummaryConfig) -> DataFrame:
    """Aggregate net sales lines per (customer_id, discount_level, store_name)."""
    periods = Periods.from_as_of(cfg.resolved().as_of)
    return activity_from_keyed(receipt_and_item_rows(lines, periods))
