"""Stored tables survive a stopped write, and replayed stream batches emit nothing twice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from tillroll.config import SummaryConfig
from tillroll.operators.net_sales import net_receipts, resolve_dimensions
from tillroll.sources.storage import LoadedTable, TableStore
from tillroll.sources.tables import read_sales_tables
from tillroll.streaming.sales_stream import UNION_SCHEMA, NetLinesSink, _widen


def test_stopped_write_leaves_a_load_readable_and_free_to_retry(spark, scratch):
    table = LoadedTable(TableStore(spark, scratch), "t", spark.range(0).schema)
    assert table.read().count() == 0
    table.add(spark.range(5), 1)
    # A writer that stops midway leaves files that it has not committed.
    spark.range(3).write.parquet(f"{scratch}/t/load=2/write=stopped/_temporary/0")
    assert sorted(map(tuple, table.read().collect())) == [(i, 1) for i in range(5)]
    table.add(spark.range(3), 2)
    assert sorted(map(tuple, table.read().where("load = 2").collect())) == [(i, 2) for i in range(3)]


def test_writes_at_the_same_time_lose_nothing(spark, scratch):
    table = LoadedTable(TableStore(spark, scratch), "t", spark.range(0).schema)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda load: table.add(spark.range(100), load), [1, 2, 3, 1, 2, 3]))
    assert table.read().distinct().count() == 300 and table.read().count() == 600


def test_replayed_batch_is_idempotent(spark, data_dir, scratch):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.001")
    cfg = SummaryConfig()
    sink = NetLinesSink(spark, TableStore(spark, scratch), resolve_dimensions(tables, cfg), cfg)
    batch = _widen(tables.header, "header").unionByName(_widen(tables.detail, "detail"))
    assert [(f.name, f.dataType) for f in batch.schema] == [(f.name, f.dataType) for f in UNION_SCHEMA]
    once = sink.apply(batch, 0).count()
    again = sink.apply(batch, 0).count()
    assert once == again == sink.lines().count() > 0


def test_history_is_read_for_the_dates_that_arrive(spark, data_dir, scratch, capsys):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.001")
    sink = NetLinesSink(spark, TableStore(spark, scratch), resolve_dimensions(tables, SummaryConfig()), SummaryConfig())
    sink.apply(_widen(tables.header, "header"), 0)
    day = tables.detail.where("date_id = 20240614")
    columns = net_receipts(tables.header, sink.dims).schema
    kept = sink.earlier("receipts_seen", 1, day, columns)
    capsys.readouterr()
    kept.explain("formatted")
    plan = capsys.readouterr().out
    partitions, rows = (plan.split(f"{kind}: [")[1].splitlines()[0] for kind in ("PartitionFilters", "PushedFilters"))
    assert "202406" in partitions and "20240614" in rows
    assert kept.count() > 0 and sink.earlier("receipts_seen", 1, day.limit(0), columns) is None


def test_a_month_is_written_where_its_rows_are(spark, data_dir, scratch):
    """One task for each month would have to take and sort a large share of the table."""
    tables = read_sales_tables(spark, f"{data_dir}/sf0.001")
    sink = NetLinesSink(spark, TableStore(spark, scratch), resolve_dimensions(tables, SummaryConfig()), SummaryConfig())
    sink.apply(_widen(tables.header, "header").unionByName(_widen(tables.detail, "detail")).repartition(3), 0)
    for kept in ("receipts_seen", "lines_seen"):
        assert len(list(Path(scratch).glob(f"{kept}/month=202406/batch_id=0/*.parquet"))) == 3


def test_results_stay_readable_after_later_writes(spark, scratch):
    store = TableStore(spark, scratch)
    first = store.write(spark.range(3), "t")
    for n in range(3):
        store.write(spark.range(n), "t")
    assert first.count() == 3
