"""Streaming maintenance of net sales lines, the activity table and the summary.

One streaming query reads both sales tables as file streams (oldest files
first) and unions them into a single stream, so each micro-batch sees the
headers and lines that landed together.  A line may land before or long
after its receipt, so the join is not a stream-stream join with a bounded
watermark; instead each batch joins its new rows against the rows of earlier
batches kept in tables:

    new pairs = new lines x (earlier + new receipts)  U  earlier lines x new receipts

Every write is keyed by the batch id (a partition of the kept tables, a tag
on the activity state and summary), and a batch only reads state from
earlier batches.  A batch replayed after a failure therefore recomputes the
same pairs and overwrites its own partition, and steps it already finished
are skipped: no row is lost to lateness and none is emitted twice.  The
stream's checkpoint records which files each batch consumed.

State lives in files, not in executor memory, so it is bounded by storage
rather than by the watermark. Earlier rows are partitioned by month and
sorted by business date, and read only for the dates that a batch brings rows for. A batch adds the activity and summary rows that it changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import SummaryConfig
from tillroll.operators.net_sales import (NET_SALES_COLUMNS, Dimensions, net_lines, net_receipts,
                                          resolve_dimensions)
from tillroll.plans.incremental import ActivityState
from tillroll.sources.schemas import NET_SALES_LINES, SALES_DETAIL, SALES_HEADER
from tillroll.sources.storage import TableStore, read_if_there
from tillroll.sources.tables import SalesTables

HEADER, DETAIL = "header", "detail"

# One wide row type for both streams; each kind fills its own columns.
_UNION_FIELDS = [T.StructField("kind", T.StringType())] + [
    f for f in SALES_HEADER.fields] + [
    f for f in SALES_DETAIL.fields if f.name not in {x.name for x in SALES_HEADER.fields}] + [
    T.StructField("detail_is_net_sales", T.StringType()),
    T.StructField("detail_loaded_at", T.TimestampNTZType())]
UNION_SCHEMA = T.StructType(_UNION_FIELDS)


def table_stream(spark: SparkSession, source: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one table.

    Under ``source`` the table is ``{name}.parquet``, a file or a folder of part
    files, or files ``{name}_{number}.parquet`` that arrive one by one.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source}/{name}{{.parquet,_[0-9]*.parquet}}")


def _widen(df: DataFrame, kind: str) -> DataFrame:
    cols = set(df.columns)
    out = []
    for f in UNION_SCHEMA.fields:
        if f.name == "kind":
            out.append(F.lit(kind).alias("kind"))
        elif kind == DETAIL and f.name == "detail_is_net_sales":
            out.append(F.col("is_net_sales").alias(f.name))
        elif kind == DETAIL and f.name == "detail_loaded_at":
            out.append(F.col("loaded_at").alias(f.name))
        elif f.name in cols and not (kind == DETAIL and f.name in ("is_net_sales", "loaded_at")):
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)


def sales_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    headers = table_stream(spark, source, "sales_header", SALES_HEADER, files_per_batch)
    details = table_stream(spark, source, "sales_detail", SALES_DETAIL, files_per_batch)
    return _widen(headers, HEADER).unionByName(_widen(details, DETAIL))


def _headers_of(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("kind") == HEADER).select(*SALES_HEADER.fieldNames())


def _details_of(batch: DataFrame) -> DataFrame:
    return (batch.where(F.col("kind") == DETAIL)
            .withColumn("is_net_sales", F.col("detail_is_net_sales"))
            .withColumn("loaded_at", F.col("detail_loaded_at"))
            .select(*SALES_DETAIL.fieldNames()))


@dataclass
class NetLinesSink:
    """Kept receipts, kept lines and emitted pairs, each partitioned by month and batch id, in order of business date."""

    spark: SparkSession
    store: TableStore
    dims: Dimensions
    cfg: SummaryConfig

    def _kept(self, name: str, columns: T.StructType) -> DataFrame | None:
        schema = T.StructType([*columns.fields, T.StructField("month", T.IntegerType()), T.StructField("batch_id", T.IntegerType())])
        kept = read_if_there(self.spark, self.store.folder(name), schema)
        return None if kept is None else kept.select(*schema.fieldNames())

    def earlier(self, name: str, batch_id: int, arrived: DataFrame, columns: T.StructType) -> DataFrame | None:
        """Kept rows of earlier batches, read only for the business dates on which rows have arrived now."""
        kept = self._kept(name, columns)
        dates = [r["date_id"] for r in arrived.select("date_id").distinct().collect()]  # days of the calendar at most
        if kept is None or not dates:
            return None
        months = sorted({d // 100 for d in dates})
        return (kept.where(F.col("month").isin(months) & F.col("date_id").isin(dates) & (F.col("batch_id") < F.lit(batch_id)))
                .drop("month", "batch_id"))

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        # Each task writes the months that it has: moving the rows to one task a month would shuffle and sort them all.
        (df.withColumn("month", F.floor(F.col("date_id") / 100).cast("int")).withColumn("batch_id", F.lit(batch_id))
           .sortWithinPartitions("month", "batch_id", "date_id")
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("month", "batch_id").parquet(self.store.folder(name)))

    def apply(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Emit the new pairs of one batch and keep its rows; returns the pairs."""
        new_receipts = net_receipts(_headers_of(batch), self.dims)
        new_lines = net_lines(_details_of(batch), self.dims, self.cfg)
        old_receipts = self.earlier("receipts_seen", batch_id, new_lines, new_receipts.schema)
        old_lines = self.earlier("lines_seen", batch_id, new_receipts, new_lines.schema)
        receipts = new_receipts if old_receipts is None else new_receipts.unionByName(old_receipts)
        pairs = new_lines.join(receipts, ["trx_key", "date_id"])
        if old_lines is not None:
            pairs = pairs.unionByName(old_lines.join(new_receipts, ["trx_key", "date_id"]))
        pairs = pairs.select(*NET_SALES_COLUMNS)
        self._write(pairs, "net_lines", batch_id)
        self._write(new_receipts, "receipts_seen", batch_id)
        self._write(new_lines, "lines_seen", batch_id)
        emitted = self._kept("net_lines", NET_SALES_LINES)
        if emitted is None:
            return self.spark.createDataFrame([], NET_SALES_LINES)
        return emitted.where(F.col("batch_id") == F.lit(batch_id)).drop("month", "batch_id")

    def lines(self) -> DataFrame:
        kept = self._kept("net_lines", NET_SALES_LINES)
        return self.spark.createDataFrame([], NET_SALES_LINES) if kept is None else kept.drop("month", "batch_id")


def run_sales_stream(spark: SparkSession, source: str, dimensions: SalesTables,
                     store: TableStore, cfg: SummaryConfig, keep: str = "lines",
                     files_per_batch: int | None = None) -> NetLinesSink:
    """Process every sales file that has landed, then stop (restartable).

    ``keep`` is "lines", "activity" (also maintain the activity table) or
    "summary" (also maintain the activity table and the summary).
    """
    cfg = cfg.resolved()
    sink = NetLinesSink(spark, store, resolve_dimensions(dimensions, cfg), cfg)
    state = ActivityState(store.child("state"), cfg)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            pairs = sink.apply(batch, batch_id)
            if keep in ("activity", "summary"):
                touched = state.merge(pairs, batch_id + 1, pairs.count())
                if keep == "summary":
                    state.refresh_summary(touched, batch_id + 1)
        finally:
            batch.unpersist()

    query = (sales_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(each_batch)
             .option("checkpointLocation", store.folder("_stream_checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return sink


def streamed_activity(store: TableStore, cfg: SummaryConfig) -> DataFrame:
    return ActivityState(store.child("state"), cfg).activity()


def streamed_summary(store: TableStore, cfg: SummaryConfig) -> DataFrame:
    return ActivityState(store.child("state"), cfg).summary()
