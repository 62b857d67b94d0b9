"""Streams of sales files landing out of order end with the batch results."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duck_connection
from tillroll.config import SummaryConfig
from tillroll.operators import summary_sql
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables
from tillroll.streaming.sales_stream import run_sales_stream, streamed_activity, streamed_summary

CFG = SummaryConfig()


def _land(src: str, landing: str, name: str, bounds, part: int) -> None:
    table = pq.read_table(f"{src}/{name}.parquet")
    lo, hi = bounds
    mask = pc.and_(pc.greater_equal(table["loaded_at"], lo), pc.less(table["loaded_at"], hi))
    pq.write_table(table.filter(mask), f"{landing}/{name}_{part:03d}.parquet")


@pytest.mark.parametrize("keep", ["lines", "activity", "summary"])
def test_stream_in_load_order_matches_batch(spark, data_dir, scratch, keep):
    src = f"{data_dir}/odd"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    times = pq.read_table(f"{src}/sales_detail.parquet", columns=["loaded_at"])["loaded_at"]
    cuts = [pc.min(times).as_py()] + [
        pc.quantile(pc.cast(times, pa.int64()), q=q)[0].as_py() for q in (0.5, 0.8, 0.95)]
    cuts = [cuts[0]] + [pa.scalar(int(c), pa.timestamp("us")).as_py() for c in cuts[1:]]
    cuts.append(pc.max(times).as_py().replace(year=2100))
    cuts[0] = cuts[0].replace(year=2000)
    store = TableStore(spark, f"{scratch}/state")
    dims = read_sales_tables(spark, src)
    # Each part lands, then the stream is started, drains what it finds, and stops,
    # so every part is also a restart from the checkpoint.
    for part in range(len(cuts) - 1):
        for name in ("sales_header", "sales_detail"):
            _land(src, landing, name, (cuts[part], cuts[part + 1]), part)
        sink = run_sales_stream(spark, landing, dims, store, CFG, keep)
    # A restart with nothing new changes nothing.
    sink = run_sales_stream(spark, landing, dims, store, CFG, keep)
    con = duck_connection(src)
    if keep == "lines":
        assert_same_rows(sink.lines(), con, summary_sql.NET_SALES_LINES_SQL)
    elif keep == "activity":
        assert_same_rows(streamed_activity(store, CFG), con, summary_sql.CUSTOMER_STORE_ACTIVITY_SQL)
    else:
        assert_same_rows(streamed_summary(store, CFG), con, summary_sql.CUSTOMER_SUMMARY_SQL)


def test_part_file_tables_and_batches_of_lines_alone(spark, data_dir, scratch):
    """Tables stored as folders of part files, with all headers landing after their lines."""
    src, landing = f"{data_dir}/sf0.001", f"{scratch}/landing"
    dims, store = read_sales_tables(spark, src), TableStore(spark, f"{scratch}/state")
    dims.detail.repartition(2).write.parquet(f"{landing}/sales_detail.parquet")
    assert run_sales_stream(spark, landing, dims, store, CFG).lines().count() == 0
    dims.header.repartition(2).write.parquet(f"{landing}/sales_header.parquet")
    sink = run_sales_stream(spark, landing, dims, store, CFG)
    assert_same_rows(sink.lines(), duck_connection(src), summary_sql.NET_SALES_LINES_SQL)
