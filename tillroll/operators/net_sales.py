"""Net sales lines: receipt lines resolved to dated, store-named sales.

A line is kept when it and its receipt both count toward net sales, its date
lies in the reporting window, its store exists, and its item is merchandise
whose subdepartment and department exist.  Copies are not removed: each pair
of a line and a receipt row with the same (trx_key, date_id) is one output
row, as in a plain inner join.

Plan shape: the five dimensions are reduced on their own (days in the
window, named stores, merchandise item ids) and broadcast into the fact scans
once their sizes are checked; the only shuffle is the join of lines to
receipts on (trx_key, date_id).  The window is also turned into a date_id
range on both fact scans so Parquet can skip row groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import NET_SALES_FLAG, SummaryConfig
from tillroll.functions.partitions import whole_group_parts
from tillroll.functions.text import clean, equals
from tillroll.sources.tables import SalesTables

# Largest dimension, in bytes of its values, that is broadcast to every task.  Bigger
# sides are left to the planner, which then shuffles them like any other table.
BROADCAST_BYTES = 32 * 2**20

NET_SALES_COLUMNS = (
    "trx_key", "date_id", "line_no", "item_id", "sale_date", "customer_id",
    "discount_level", "store_name", "amount", "discount_type", "price_type",
)


def bounded_broadcast(df: DataFrame, size: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured ``size`` in bytes is within ``limit``."""
    return F.broadcast(df) if size <= limit else df


def value_bytes(df: DataFrame) -> Column:
    """Aggregate: the bytes that the rows of ``df`` take, 8 for each value and the length of each text."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    return F.coalesce(F.sum(sum(texts, F.lit(8 * len(df.columns))).cast("long")), F.lit(0))


def _is_net(col: str, collation: str | None = None) -> Column:
    if collation:
        return equals(col, NET_SALES_FLAG, collation)
    # startswith is pushed to the Parquet reader; the trimmed comparison decides.
    return F.col(col).startswith(NET_SALES_FLAG) & equals(col, NET_SALES_FLAG)


@dataclass(frozen=True)
class Dimensions:
    """Dimensions reduced to what the net-sales join needs."""

    days: DataFrame          # date_id, sale_date: calendar days inside the window
    stores: DataFrame        # store_id, store_name (trailing spaces removed)
    merchandise: DataFrame   # item_id of items that resolve and are not excluded
    first_date_id: int | None
    last_date_id: int | None
    collation: str | None = None

    def date_id_filter(self, col: str = "date_id") -> Column:
        if self.first_date_id is None:
            return F.lit(False)
        return F.col(col).between(self.first_date_id, self.last_date_id)


def resolve_dimensions(tables: SalesTables, cfg: SummaryConfig) -> Dimensions:
    """Reduce the dimensions and size-check them for broadcasting."""
    days = (tables.calendar
            .where(F.col("calendar_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end)))
            .where(F.col("date_id").isNotNull())
            .select("date_id", F.col("calendar_date").alias("sale_date")))

    stores = (tables.stores.where(F.col("store_id").isNotNull())
              .select("store_id", clean("store_name", cfg.collation).alias("store_name")))
    merchandise = (tables.items
                   .where(F.col("item_id").isNotNull())
                   .where(~F.col("item_id").isin(list(cfg.excluded_items)))
                   .join(tables.subdepartments.select("subdepartment_id", "department_id"),
                         "subdepartment_id")
                   .join(tables.departments.select("department_id"), "department_id", "left_semi")
                   .select("item_id"))
    # One job sizes all three sides and finds the window's date_id range.
    stats = {r["side"]: r for r in (
        days.agg(F.lit("days").alias("side"), value_bytes(days).alias("n"),
                 F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
        .unionByName(stores.agg(F.lit("stores").alias("side"), value_bytes(stores).alias("n"),
                                F.lit(None).cast("int").alias("lo"),
                                F.lit(None).cast("int").alias("hi")))
        .unionByName(merchandise.agg(F.lit("items").alias("side"), value_bytes(merchandise).alias("n"),
                                     F.lit(None).cast("int").alias("lo"),
                                     F.lit(None).cast("int").alias("hi")))
        .collect())}
    return Dimensions(
        days=bounded_broadcast(days, stats["days"]["n"]),
        stores=bounded_broadcast(stores, stats["stores"]["n"]),
        merchandise=bounded_broadcast(merchandise, stats["items"]["n"]),
        first_date_id=stats["days"]["lo"],
        last_date_id=stats["days"]["hi"],
        collation=cfg.collation,
    )


def net_receipts(header: DataFrame, dims: Dimensions, more: tuple[str, ...] = ()) -> DataFrame:
    """Receipt rows that count toward net sales, dated in the window, at a known store."""
    return (header
            .where(dims.date_id_filter())
            .where(_is_net("is_net_sales", dims.collation))
            .join(dims.days.select("date_id"), "date_id", "left_semi")
            .join(dims.stores, "store_id")
            .select("trx_key", "date_id",
                    clean("customer_id", dims.collation).alias("customer_id"),
                    "discount_level", "store_name", *more))


def net_lines(detail: DataFrame, dims: Dimensions, cfg: SummaryConfig) -> DataFrame:
    """Receipt lines that count toward net sales, dated in the window, selling merchandise."""
    return (detail
            .where(dims.date_id_filter())
            .where(~F.col("item_id").isin(list(cfg.excluded_items)))
            .where(_is_net("is_net_sales", dims.collation))
            .join(dims.days, "date_id")
            .join(dims.merchandise, "item_id", "left_semi")
            .select("trx_key", "date_id", "line_no", "item_id", "sale_date", "amount",
                    clean("discount_type", dims.collation).alias("discount_type"),
                    clean("price_type", dims.collation).alias("price_type")))


def net_sales_lines(tables: SalesTables, cfg: SummaryConfig,
                    dims: Dimensions | None = None, more: tuple[str, ...] = (),
                    parts: tuple[int, ...] = ()) -> DataFrame:
    """Join net lines to net receipts on (trx_key, date_id); ``more`` names further receipt columns to keep.

    ``parts`` is the number of partitions to join in, each with whole receipts, if Spark is not to choose it.
    """
    dims = dims or resolve_dimensions(tables, cfg)
    lines = net_lines(tables.detail, dims, cfg)
    receipts = net_receipts(tables.header, dims, more)
    if parts:
        lines, receipts = (df.repartition(*parts, "trx_key", "date_id") for df in (lines, receipts))
    return lines.join(receipts, ["trx_key", "date_id"]).select(*NET_SALES_COLUMNS, *more)


def receipt_parts(tables: SalesTables) -> tuple[int, ...]:
    """``parts`` of ``net_sales_lines`` for large tables; none for small ones or if one receipt would fill a partition."""
    key = ["trx_key", "date_id"]
    return whole_group_parts(tables.detail.select(key).unionByName(tables.header.select(key)), *key)


def receipt_key(whole_receipts: bool) -> list[str | Column]:
    """What to group joined lines by to get one row per receipt.

    Lines joined in ``receipt_parts`` hold ``whole_receipts`` in each partition and need no
    further shuffle. Otherwise the key differs from the join's columns, so that Spark can
    split a receipt key with very many lines in the join.
    """
    return ["trx_key", "date_id"] if whole_receipts else [F.struct("trx_key", "date_id").alias("receipt")]


# --- line validation -------------------------------------------------------

def checked_lines(tables: SalesTables) -> DataFrame:
    """Every sales_detail row with the lookups the audits need, copies kept.

    Receipt copies are identical, so headers are reduced to one row per
    (trx_key, date_id) before the left join; each line keeps exactly one row.
    The dimension lookups are broadcast after a size check.
    """
    receipts = (tables.header
                .select("trx_key", "date_id", "store_id",
                        F.col("is_net_sales").alias("receipt_net"))
                .dropDuplicates(["trx_key", "date_id"])
                .withColumn("has_receipt", F.lit(True)))
    calendar = tables.calendar.select("date_id", "calendar_date", F.lit(True).alias("has_day")) \
        .where(F.col("date_id").isNotNull())
    stores = tables.stores.select("store_id", F.lit(True).alias("has_store")) \
        .where(F.col("store_id").isNotNull())
    items = tables.items.select("item_id", "subdepartment_id", F.lit(True).alias("has_item")) \
        .where(F.col("item_id").isNotNull())
    subdeps = tables.subdepartments.select("subdepartment_id", "department_id",
                                           F.lit(True).alias("has_subdepartment")) \
        .where(F.col("subdepartment_id").isNotNull())
    depts = tables.departments.select("department_id", F.lit(True).alias("has_department")) \
        .where(F.col("department_id").isNotNull())
    lookups = [(calendar, "date_id"), (stores, "store_id"), (items, "item_id"),
               (subdeps, "subdepartment_id"), (depts, "department_id")]
    sizes = byte_sizes([dim for dim, _ in lookups])

    out = tables.detail.join(receipts, ["trx_key", "date_id"], "left")
    for (dim, key), size in zip(lookups, sizes):
        out = out.join(bounded_broadcast(dim, size), key, "left")
    return out


def byte_sizes(frames: list[DataFrame]) -> list[int]:
    """The sizes of several frames in one job."""
    stacked = None
    for i, df in enumerate(frames):
        part = df.agg(F.lit(i).alias("i"), value_bytes(df).alias("n"))
        stacked = part if stacked is None else stacked.unionByName(part)
    found = {r["i"]: r["n"] for r in stacked.collect()}
    return [found[i] for i in range(len(frames))]


def _missing(flag: str) -> Column:
    return F.col(flag).isNull()


def filter_reason(cfg: SummaryConfig) -> Column:
    """The first net-sales rule a checked line fails, or 'kept'."""
    def not_net(col: str) -> Column:
        return ~F.coalesce(equals(col, NET_SALES_FLAG), F.lit(False))

    in_window = F.col("calendar_date").between(F.lit(cfg.window_start), F.lit(cfg.window_end))
    return (F.when(_missing("has_receipt"), "no_header")
             .when(not_net("receipt_net"), "header_not_net")
             .when(not_net("is_net_sales"), "line_not_net")
             .when(_missing("has_day"), "no_calendar_day")
             .when(~F.coalesce(in_window, F.lit(False)), "outside_window")
             .when(F.col("item_id").isin(list(cfg.excluded_items)), "excluded_item")
             .when(_missing("has_store"), "unknown_store")
             .when(_missing("has_item"), "unknown_item")
             .when(_missing("has_subdepartment"), "no_subdepartment")
             .when(_missing("has_department"), "no_department")
             .otherwise("kept"))


def net_sales_filter_audit(tables: SalesTables, cfg: SummaryConfig) -> DataFrame:
    """Lines and amount lost at each filter and join of the net-sales step."""
    return (checked_lines(tables)
            .groupBy(filter_reason(cfg).alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast("decimal(28,2)").alias("amount")))


def broken_reference() -> Column:
    """The first broken reference of a line, or NULL when all references resolve."""
    return (F.when(_missing("has_receipt"), "no_header")
             .when(_missing("has_day"), "no_calendar_day")
             .when(_missing("has_store"), "unknown_store")
             .when(_missing("has_item"), "unknown_item")
             .when(_missing("has_subdepartment"), "no_subdepartment")
             .when(_missing("has_department"), "no_department"))


DETAIL_COLUMNS = ("trx_key", "date_id", "line_no", "item_id", "quantity", "amount",
                  "discount_type", "price_type", "is_net_sales", "loaded_at")


def orphan_lines(tables: SalesTables) -> DataFrame:
    """Lines that break a reference to a receipt, day, store, item or hierarchy level."""
    return (checked_lines(tables)
            .withColumn("reason", broken_reference())
            .where(F.col("reason").isNotNull())
            .select(*DETAIL_COLUMNS, "reason"))
