"""The sales history: receipt lines with their receipt's columns, as a catalog table by business date.

Loads may come late, twice, in any order or at the same time. Each load first adds its
rows to an arrivals table, as partitions of its own. It then builds the history of the
dates that it brought rows for from all their arrivals, in a new folder, and points these
dates' partitions there. Other dates stay as they are, and readers see a whole date or none.

If another load added rows for a date meanwhile, the date is built again. So whichever
load publishes a date last has seen all its arrivals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.schemas import SALES_DETAIL, SALES_HEADER

RECEIPT = ("trx_key", "date_id")
LINE = (*RECEIPT, "line_no")
LINE_COLUMNS = ("item_id", "quantity", "amount", "discount_type", "price_type", "line_is_net_sales", "loaded_at")
RECEIPT_COLUMNS = ("store_id", "register_no", "customer_id", "discount_level", "header_is_net_sales", "trx_time")
COLUMNS = (*LINE, *LINE_COLUMNS, *RECEIPT_COLUMNS)

# Rows of a date, on average, that one task brings into the history.
ROWS_PER_PART = 1_000_000


class SalesHistory:
    """The history table ``name`` and its arrivals, ``name``_arrivals; made under ``folder`` if they don't exist."""

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.spark, self.name, self.arrivals, self.folder = spark, name, f"{name}_arrivals", folder.rstrip("/")
        types = {f.name: f.dataType.simpleString() for f in (*SALES_HEADER, *SALES_DETAIL)}
        types["line_is_net_sales"] = types["header_is_net_sales"] = types["is_net_sales"]
        columns = ", ".join(f"{c} {types[c]}" for c in COLUMNS)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (date_id) LOCATION '{self.folder}/history'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.arrivals} ({columns}, is_line boolean, load string) USING parquet "
                  f"PARTITIONED BY (date_id, load) LOCATION '{self.folder}/arrivals'")

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*COLUMNS)

    def load(self, header: DataFrame, detail: DataFrame) -> None:
        """Add receipts and lines, and bring the history of their business dates up to date."""
        lines = detail.withColumnRenamed("is_net_sales", "line_is_net_sales").select(*LINE, *LINE_COLUMNS, F.lit(True).alias("is_line"))
        receipts = header.withColumnRenamed("is_net_sales", "header_is_net_sales").select(*RECEIPT, *RECEIPT_COLUMNS, F.lit(False).alias("is_line"))
        load = uuid.uuid4().hex
        rows = lines.unionByName(receipts, allowMissingColumns=True).hint("rebalance", "date_id")
        path, waiting = self._write_by_date(rows, f"arrivals/{load}")
        self._add_partitions(self.arrivals, {f"date_id={d}, load='{load}'": f"{path}/date_id={d}" for d in waiting})
        while waiting:
            seen = self._loads_by_date(waiting)
            self._publish(seen)
            now = self._loads_by_date(waiting)
            waiting = {d for d in waiting if now[d] != seen[d]}

    def _write_by_date(self, rows: DataFrame, name: str) -> tuple[str, set[int]]:
        """Write rows to a new folder with one subfolder for each date; returns it and the dates."""
        path = f"{self.folder}/{name}"
        written = Observation()
        dates = F.array_join(F.collect_set(F.col("date_id").cast("string")), " ").alias("dates")
        rows.observe(written, dates).write.partitionBy("date_id").parquet(path)
        return path, set(map(int, written.get["dates"].split()))

    def _partitions(self, table: str) -> list[dict[str, str]]:
        return [dict(part.split("=") for part in r[0].split("/")) for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]

    def _add_partitions(self, table: str, places: dict[str, str]) -> None:
        if places:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
                f"PARTITION ({part}) LOCATION '{path}'" for part, path in places.items()))

    def _loads_by_date(self, dates: Iterable[int]) -> dict[int, set[str]]:
        """The loads that brought rows for each of the dates."""
        loads: dict[int, set[str]] = {d: set() for d in dates}
        for part in self._partitions(self.arrivals):
            if int(part["date_id"]) in loads:
                loads[int(part["date_id"])].add(part["load"])
        return loads

    def _arrived(self, dates: Iterable[int]) -> DataFrame:
        return self.spark.table(self.arrivals).where(F.col("date_id").isin(list(dates)))

    def built(self, dates: Iterable[int], parts: int) -> DataFrame:
        """The history of the dates from their arrivals.

        Rows are shuffled once, by date and ``parts`` groups of receipts. Lines then meet their receipts, copies are
        removed and dates are written where the rows are. Copies are equal; should they differ, the smallest wins
        whatever the order of arrival.
        """
        arrived = (self._arrived(dates).withColumn("part", F.pmod(F.xxhash64("trx_key"), F.lit(parts)).cast("int"))
                   .repartition("date_id", "part"))
        receipt = F.min(F.when(~F.col("is_line") & F.col("trx_key").isNotNull(), F.struct(*RECEIPT_COLUMNS)))
        lines = (arrived.withColumn("receipt", receipt.over(Window.partitionBy(*RECEIPT, "part"))).where("is_line")
                 .groupBy(*LINE, "part").agg(F.min(F.struct(*LINE_COLUMNS)).alias("line"), F.min("receipt").alias("receipt")))
        return lines.select(*LINE, "line.*", "receipt.*").select(*COLUMNS)

    def _publish(self, loads: dict[int, set[str]]) -> None:
        """Build the history of the given dates from their arrivals and show it to readers."""
        parts = 1 + self._arrived(loads).count() // (len(loads) * ROWS_PER_PART)
        path, built = self._write_by_date(self.built(loads, parts), f"history/{uuid.uuid4().hex}")
        known = {int(p["date_id"]) for p in self._partitions(self.name)}
        self._add_partitions(self.name, {f"date_id={d}": f"{path}/date_id={d}" for d in built - known})
        for d in built & known:
            self.spark.sql(f"ALTER TABLE {self.name} PARTITION (date_id={d}) SET LOCATION '{path}/date_id={d}'")


def loaded_between(first: datetime | None, end: datetime | None) -> Column:
    """Rows that reached the warehouse from ``first`` on and before ``end``; None leaves a side open."""
    since = F.lit(True) if first is None else F.col("loaded_at") >= F.lit(str(first)).cast("timestamp_ntz")
    return since if end is None else since & (F.col("loaded_at") < F.lit(str(end)).cast("timestamp_ntz"))


SALES_HISTORY_SQL = """
SELECT DISTINCT d.trx_key, d.date_id, d.line_no, d.item_id, d.quantity, d.amount, d.discount_type, d.price_type,
       d.is_net_sales AS line_is_net_sales, d.loaded_at, h.store_id, h.register_no, h.customer_id, h.discount_level,
       h.is_net_sales AS header_is_net_sales, h.trx_time
FROM sales_detail d LEFT JOIN sales_header h ON h.trx_key = d.trx_key AND h.date_id = d.date_id"""
