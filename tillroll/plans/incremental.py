"""Incremental maintenance of the activity table and the customer summary.

Distinct visit and item counts are not additive across loads, so the job keeps
compact rows that are: spend per receipt and day, and the first purchase of each
item. Neither depends on the run's clock. A load is applied in three steps:

1. delta lines: every (line, receipt) pair with at least one side in the new
   load, that is new lines against all receipts plus earlier lines against
   new receipts, so a late line of an early receipt and a late receipt of
   early lines both count, and nothing counted before is counted again;
2. their compact rows are added to those of earlier loads;
3. activity rows of the touched groups are computed anew from the compact rows, and
   summary rows of the touched customers (or anonymous stores) from the activity
   rows, and added. Readers take the newest row per key; untouched rows stay as stored.

Both the new lines and the compact rows are shuffled once, by customer; all
groupings then work within a partition.

Files are only ever added, and each load counts once however often it was
written. So a load may be repeated, stopped midway or run beside another.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import SummaryConfig
from tillroll.operators.activity import GROUP, activity_from_keyed, gathered
from tillroll.functions.text import is_blank
from tillroll.operators.net_sales import BROADCAST_BYTES, Dimensions, byte_sizes, net_sales_lines, resolve_dimensions
from tillroll.operators.summary import ROW_KEY, customer_summary_rows, with_row_key
from tillroll.plans.snapshots import first_purchases, keyed_rows_at, receipt_days
from tillroll.sources.schemas import CUSTOMER_SUMMARY, NET_SALES_LINES
from tillroll.sources.storage import LoadedTable, TableStore
from tillroll.sources.tables import SalesTables

ACTIVITY = "customer_store_activity"
SUMMARY = "customer_summary"


def _matching(left: DataFrame, right: DataFrame, cols: tuple[str, ...], how: str) -> DataFrame:
    """Semi or anti join on ``cols`` where NULL keys match NULL keys."""
    cond = reduce(and_, [left[c].eqNullSafe(right[c]) for c in cols])
    return left.join(right, cond, how)


def loaded_between(df: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """Rows with start <= loaded_at < end (either bound may be open)."""
    if start is not None:
        df = df.where(F.col("loaded_at") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("loaded_at") < F.lit(end))
    return df


def delta_lines(tables: SalesTables, cfg: SummaryConfig, start: datetime,
                end: datetime | None = None, dims: Dimensions | None = None) -> DataFrame:
    """Net sales pairs that involve a header or a line loaded in [start, end)."""
    dims = dims or resolve_dimensions(tables, cfg)
    all_headers = loaded_between(tables.header, None, end)
    new_headers = loaded_between(tables.header, start, end)
    new_details = loaded_between(tables.detail, start, end)
    old_details = loaded_between(tables.detail, None, start)
    return (net_sales_lines(tables.with_facts(all_headers, new_details), cfg, dims)
            .unionByName(net_sales_lines(tables.with_facts(new_headers, old_details), cfg, dims)))


class ActivityState:
    """What an incremental job keeps, and the activity and summary rows that follow from it."""

    def __init__(self, store: TableStore, cfg: SummaryConfig):
        self.store, self.cfg = store, cfg
        spark = store.spark
        no_lines = gathered(spark.createDataFrame([], NET_SALES_LINES), "trx_key")
        days, firsts = receipt_days(no_lines), first_purchases(no_lines)
        activity = activity_from_keyed(keyed_rows_at(gathered(days, "trx_key"), gathered(firsts, "item_id"), cfg))
        seen = T.StructField("seen", T.LongType())
        self.days = LoadedTable(store, "receipt_days", days.schema)
        self.firsts = LoadedTable(store, "first_purchases", firsts.schema)
        self.activity_rows = LoadedTable(store, ACTIVITY, T.StructType([*activity.schema.fields, seen]))
        self.summary_rows = LoadedTable(store, SUMMARY, T.StructType(
            [*CUSTOMER_SUMMARY.fields, T.StructField("anonymous_store", T.StringType()), seen]))

    def merge(self, lines: DataFrame, load: int, rows: int = 0) -> DataFrame:
        """Add a load's net sales lines (``rows`` at most, if known) and the activity rows that they change; returns the changed groups."""
        lines = gathered(lines.select(*GROUP, "trx_key", "item_id", "sale_date", "amount", "discount_type", "price_type"), "trx_key", rows).persist()
        try:
            self.firsts.add(first_purchases(lines), load)
            self.days.add(receipt_days(lines), load)
        finally:
            lines.unpersist()
        touched = self.store.write(self.days.read().where(F.col("load") == load).select(*GROUP).distinct(), "touched_groups")
        self.activity_rows.add(self._activity(touched, load), load)
        return touched

    def refresh_summary(self, touched: DataFrame, load: int) -> DataFrame:
        """Add new summary rows for the customers (or anonymous stores) of ``touched`` groups; returns the summary."""
        keys = with_row_key(touched).select(*ROW_KEY).distinct()
        activity = self.store.write(
            _matching(with_row_key(self._current()), keys, ROW_KEY, "left_semi").drop("anonymous_store"), "touched_activity")
        seen = with_row_key(activity).groupBy(*ROW_KEY).agg(F.sum("seen").alias("seen"))
        fresh = _summary_keys(customer_summary_rows(activity.drop("seen"), self.cfg))
        self.summary_rows.add(_joined(fresh, seen, ROW_KEY), load)
        return self.summary()

    def _activity(self, touched: DataFrame | None = None, load: int | None = None) -> DataFrame:
        """Activity rows from all loads, with the number of receipt rows ``seen`` for each; of the groups that a load touched, if given."""
        days, firsts = self.days.read(), self.firsts.read()
        n_days, n_firsts = days.count(), firsts.count()
        if touched is not None and byte_sizes([touched])[0] <= BROADCAST_BYTES:  # few groups: leave the others' rows where they are
            days, firsts = (_matching(rows, F.broadcast(touched), GROUP, "left_semi") for rows in (days, firsts))
        days = gathered(days, "trx_key", n_days).dropDuplicates([*GROUP, "part", "trx_key", "sale_date", "load"])
        firsts = gathered(firsts, "item_id", n_firsts).groupBy(*GROUP, "part", "item_id").agg(F.min("first_date").alias("first_date"))
        new = F.lit(True) if load is None else F.col("load") == load
        keyed = keyed_rows_at(days, firsts, self.cfg, (F.count(F.lit(1)).alias("seen"), F.max(new).alias("new")))
        rows = activity_from_keyed(keyed, (F.sum("seen").alias("seen"), F.max("new").alias("new")))
        return rows.where("new").drop("new")

    def _current(self) -> DataFrame:
        if self.cfg.as_of is None:  # stored rows have the periods of an earlier clock
            return self._activity()
        return _newest(self.activity_rows, GROUP)

    def activity(self) -> DataFrame:
        """The activity table with all loads merged."""
        return self._current().drop("seen")

    def summary(self) -> DataFrame:
        """The summary with all refreshes merged."""
        if self.cfg.as_of is None:
            return customer_summary_rows(self.activity(), self.cfg)
        return _newest(self.summary_rows, ROW_KEY).select(*CUSTOMER_SUMMARY.fieldNames())


def _newest(table: LoadedTable, key: tuple[str, ...]) -> DataFrame:
    """One row per key: the one that was computed from the most kept rows.

    A writer first adds its load and then reads what is there. Of writers at the
    same time, the last to add sees the loads of all, so its row is complete.
    """
    row = F.max_by(F.struct(*table.columns), "seen").alias("row")
    return table.read().groupBy(*[F.col(c).alias(f"key_{c}") for c in key]).agg(row).select("row.*")


def _joined(rows: DataFrame, more: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Adds the other columns of ``more`` by ``key``, where NULL matches NULL."""
    more = more.select([F.col(c).alias(f"key_{c}") if c in key else F.col(c) for c in more.columns])
    match = reduce(and_, [F.col(c).eqNullSafe(F.col(f"key_{c}")) for c in key])
    return rows.join(more, match).drop(*[f"key_{c}" for c in key])


def _summary_keys(summary: DataFrame) -> DataFrame:
    return summary.withColumn("anonymous_store", F.when(is_blank("customer_id"), F.col("main_store")))


def split_load(tables: SalesTables, cutoff: datetime) -> SalesTables:
    """The tables as they stood before ``cutoff`` on loaded_at."""
    return tables.with_facts(loaded_between(tables.header, None, cutoff),
                             loaded_between(tables.detail, None, cutoff))
