"""Monthly history of the customer summary.

Each snapshot is the summary as it would have been computed at the start of
a month: as-of that day at the standard time of day, window ending the day
before.

Plan shape.  The net sales lines of the widest window are stored once and then
shuffled once, by customer.  All snapshots come out of the same groupings, which
work within a partition: each receipt and each item carries one bit for every
snapshot that counts it, and spend is summed by day before it is dealt to the
snapshots.  Sales with a blank id are grouped apart, as they are many rows of
few groups: these shrink before they are shuffled.  All snapshots are written by
one job into a new folder, partitioned by as_of_date, so earlier results stay
readable.

The module also has the compact rows that incremental loads keep, which do not
depend on the as-of clock:

* receipt days: per (group, trx_key, sale_date), spend in cents in total and
  per discount bucket;
* first purchases: per (group, item_id), the first sale date.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import SummaryConfig
from tillroll.functions.dates import Periods
from tillroll.functions.partitions import enough_parts
from tillroll.functions.text import is_blank, is_identified
from tillroll.operators.activity import (GROUP, ITEM, PERIOD_SPENDS, RECEIPT, SPEND_BUCKETS,
                                         bucket_conditions, from_cents, period_conditions, sum_if, to_cents)
from tillroll.operators.net_sales import net_sales_lines
from tillroll.operators.summary import customer_summary_rows
from tillroll.sources.schemas import SUMMARY_COLUMNS
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import SalesTables


def month_starts(first: date, last: date) -> list[date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + timedelta(days=4)).replace(day=1)
    return out


def snapshot_config(base: SummaryConfig, month: date) -> SummaryConfig:
    clock = (base.as_of or datetime.combine(month, datetime.min.time())).time()
    return replace(base, window_end=month - timedelta(days=1),
                   as_of=datetime.combine(month, clock))


def receipt_days(lines: DataFrame) -> DataFrame:
    """Spend per (group, receipt, sale date) of gathered lines, in cents, in total and per bucket."""
    buckets = bucket_conditions()
    return (lines.withColumn("cents", to_cents(F.col("amount")))
            .groupBy(*GROUP, "part", "trx_key", "sale_date")
            .agg(F.sum("cents").alias("total_spend"),
                 *[sum_if(c, "cents").alias(b) for b, c in buckets.items()])
            .drop("part"))


def first_purchases(lines: DataFrame) -> DataFrame:
    """First sale date of each item per group and part of gathered lines."""
    return lines.groupBy(*GROUP, "part", "item_id").agg(F.min("sale_date").alias("first_date")).drop("part")


def keyed_rows_at(days: DataFrame, firsts: DataFrame, cfg: SummaryConfig, more: tuple[Column, ...] = ()) -> DataFrame:
    """The activity step's keyed rows for one window and clock, from the gathered compact tables; receipts with ``more`` aggregates."""
    periods = Periods.from_as_of(cfg.resolved().as_of)
    window = F.col("sale_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end))
    d = F.col("sale_date")
    receipts = (days.where(window)
                .groupBy(*GROUP, "part", "trx_key")
                .agg(F.min("sale_date").alias("first_visit"),
                     F.max("sale_date").alias("last_visit"),
                     F.sum("total_spend").alias("total_spend"),
                     *[sum_if(c, "total_spend").alias(p)
                       for p, c in period_conditions(periods).items()],
                     *[F.sum(b).alias(b) for b in SPEND_BUCKETS],
                     F.max(periods.in_last_3m(d).cast("int")).alias("last_3m_visits"),
                     F.max(periods.in_prior_3m(d).cast("int")).alias("prior_3m_visits"), *more)
                .withColumn("kind", F.lit(RECEIPT)).withColumnRenamed("trx_key", "key").drop("part"))
    items = (firsts.where(F.col("first_date").between(F.lit(cfg.window_start),
                                                      F.lit(cfg.window_end)))
             .select(*GROUP, F.lit(ITEM).alias("kind"), F.col("item_id").alias("key")))
    return receipts.unionByName(items, allowMissingColumns=True)


# Snapshots computed together: one for each bit of a long integer, without its sign.
TOGETHER = 63

DAY = 2  # kind of the rows that hold a day's spend, beside RECEIPT and ITEM


def _bits(conditions: list[Column]) -> Column:
    """A long integer with one bit for each condition that holds."""
    return reduce(Column.bitwiseOR, [F.when(c, F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, c in enumerate(conditions)])


def activity_by_month(lines: DataFrame, configs: list[SummaryConfig]) -> DataFrame:
    """The activity rows of each configuration's window and clock, told apart by ``as_of_date``."""
    day = F.col("sale_date")
    periods = [Periods.from_as_of(cfg.as_of) for cfg in configs]
    windows = [day.between(F.lit(cfg.window_start), F.lit(cfg.window_end)) for cfg in configs]
    keys = F.array(*[F.struct(F.lit(kind).alias("kind"), key.cast("long").alias("key"))
                     for kind, key in ((RECEIPT, F.col("trx_key")), (ITEM, F.col("item_id")), (DAY, F.unix_date(day)))])
    money = ("total_spend", *SPEND_BUCKETS)
    keyed = (lines.select(*GROUP, "sale_date", to_cents(F.col("amount")).alias("cents"), "discount_type", "price_type",
                          _bits(windows).alias("counted"),
                          _bits([w & p.in_last_3m(day) for w, p in zip(windows, periods)]).alias("last_3m"),
                          _bits([w & p.in_prior_3m(day) for w, p in zip(windows, periods)]).alias("prior_3m"), F.inline(keys))
             .groupBy(*GROUP, "kind", "key")
             .agg(*[F.bit_or(c).alias(c) for c in ("counted", "last_3m", "prior_3m")], F.sum("cents").alias("total_spend"),
                  *[sum_if(c, "cents").alias(b) for b, c in bucket_conditions().items()]))
    kind = F.col("kind")
    # Receipts and items that count in the same snapshots are alike from here on.
    alike = (keyed.groupBy(*GROUP, "kind", "counted", "last_3m", "prior_3m", F.when(kind == DAY, F.date_from_unix_date(F.col("key").cast("int"))).alias("sale_date"))
             .agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(m) for m in money]))
    snapshots = F.array(*[F.struct(F.lit(1 << i).cast("long").alias("bit"), F.lit(p.as_of_date).alias("as_of_date"),
                                   F.lit(p.m3).alias("m3"), F.lit(p.m6).alias("m6"), F.lit(p.m12).alias("m12"))
                          for i, p in enumerate(periods)])

    def has(bits: str) -> Column:
        return F.col(bits).bitwiseAND(F.col("bit")) != 0

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0)))

    def spend(of: str, condition: Column = F.lit(True)) -> Column:
        return from_cents(F.sum(F.when((kind == DAY) & condition, F.col(of)).otherwise(F.lit(0))))

    m3, m6, m12 = F.col("m3"), F.col("m6"), F.col("m12")
    spans = {"last_3m_spend": day >= m3, "prior_3m_spend": (day >= m6) & (day < m3),
             "last_6m_spend": day >= m6, "prior_6m_spend": (day >= m12) & (day < m6)}
    return (alike.select("*", F.inline(snapshots)).where(has("counted"))
            .groupBy(*GROUP, "as_of_date")
            .agg(F.min("sale_date").alias("first_visit"), F.max("sale_date").alias("last_visit"),
                 count(kind == RECEIPT).alias("total_visits"), count((kind == RECEIPT) & has("last_3m")).alias("last_3m_visits"),
                 count((kind == RECEIPT) & has("prior_3m")).alias("prior_3m_visits"), count(kind == ITEM).alias("distinct_items"),
                 *[spend(m).alias(m) for m in money], *[spend("total_spend", c).alias(name) for name, c in spans.items()]))


def history_lines(tables: SalesTables, base: SummaryConfig, store: TableStore, months: list[date]) -> DataFrame:
    """The stored net sales lines of the newest month's window, which is the widest."""
    return store.write(net_sales_lines(tables, snapshot_config(base, max(months)))
                       .select(*GROUP, "trx_key", "item_id", "sale_date", "amount", "discount_type", "price_type"), "history_lines")


def summary_snapshots(tables: SalesTables, base: SummaryConfig, store: TableStore,
                      months: list[date], lines: DataFrame | None = None) -> DataFrame:
    """Compute and store one summary per month start; return all of them. ``lines`` are their ``history_lines``, if there already."""
    if lines is None:
        lines = history_lines(tables, base, store, months)
    by_customer = (*enough_parts(lines, lines.count()), "customer_id")
    parts = []
    for some in (months[i:i + TOGETHER] for i in range(0, len(months), TOGETHER)):
        configs = [snapshot_config(base, month) for month in some]
        for rows in (lines.where(is_identified("customer_id")).repartition(*by_customer), lines.where(is_blank("customer_id"))):
            parts.append(customer_summary_rows(activity_by_month(rows, configs), configs[-1], as_of="as_of_date"))
    out = reduce(DataFrame.unionByName, parts)
    path = store.new_folder("customer_summary_snapshots")
    out.write.partitionBy("as_of_date").parquet(path)
    return store.spark.read.schema(out.schema).parquet(path).select("as_of_date", *SUMMARY_COLUMNS)
