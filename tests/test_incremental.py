"""Incremental loads end equal to a full rebuild, and repeating a load changes nothing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from compare import assert_same_rows, duck_connection
from tillroll.config import SummaryConfig
from tillroll.operators import summary_sql
from tillroll.operators.net_sales import net_sales_lines
from tillroll.plans.incremental import ActivityState, delta_lines, split_load
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables

CFG = SummaryConfig()


@pytest.mark.parametrize("cutoff", [datetime(2025, 1, 15), datetime(2024, 6, 1)])
def test_merge_then_repeat(spark, data_dir, scratch, cutoff):
    root = f"{data_dir}/odd"
    tables = read_sales_tables(spark, root)
    state = ActivityState(TableStore(spark, scratch), CFG)
    first, delta = net_sales_lines(split_load(tables, cutoff), CFG), delta_lines(tables, CFG, cutoff)
    con = duck_connection(root)
    for lines, load in ((first, 1), (delta, 2), (delta, 2), (first, 1)):  # the last two repeat loads
        summary = state.refresh_summary(state.merge(lines, load), load)
        if load == 2:
            assert_same_rows(state.activity(), con, summary_sql.CUSTOMER_STORE_ACTIVITY_SQL)
            assert_same_rows(summary, con, summary_sql.CUSTOMER_SUMMARY_SQL)
    assert_same_rows(summary, con, summary_sql.CUSTOMER_SUMMARY_SQL)


def test_summary_is_refreshed_from_the_activity_rows(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    state = ActivityState(TableStore(spark, scratch), CFG)
    touched = state.merge(net_sales_lines(read_sales_tables(spark, root), CFG), 1)
    state.days = state.firsts = None  # the receipts and items are not read again
    assert_same_rows(state.refresh_summary(touched, 1), duck_connection(root), summary_sql.CUSTOMER_SUMMARY_SQL)


def test_loads_at_the_same_time_end_as_one_after_the_other(spark, data_dir, scratch):
    root, cutoff = f"{data_dir}/sf0.001", datetime(2024, 9, 1)
    tables = read_sales_tables(spark, root)
    loads = [(net_sales_lines(split_load(tables, cutoff), CFG), 1), (delta_lines(tables, CFG, cutoff), 2)]

    def run(load):
        state = ActivityState(TableStore(spark, scratch), CFG)
        state.refresh_summary(state.merge(*load), load[1])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run, loads + loads))
    state, con = ActivityState(TableStore(spark, scratch), CFG), duck_connection(root)
    assert_same_rows(state.activity(), con, summary_sql.CUSTOMER_STORE_ACTIVITY_SQL)
    assert_same_rows(state.summary(), con, summary_sql.CUSTOMER_SUMMARY_SQL)


def test_snapshot_of_last_month_equals_summary(spark, data_dir, scratch):
    from datetime import date

    from tillroll.plans.snapshots import summary_snapshots
    root = f"{data_dir}/sf0.001"
    tables = read_sales_tables(spark, root)
    months = [date(2025, 1, 1), date(2025, 4, 1)]
    snaps = summary_snapshots(tables, CFG, TableStore(spark, scratch), months)
    again = summary_snapshots(tables, CFG, TableStore(spark, scratch), months)  # leaves the first result readable
    assert again.exceptAll(snaps).isEmpty()
    con = duck_connection(root)
    last = snaps.where("as_of_date = DATE'2025-04-01'").drop("as_of_date")
    assert_same_rows(last, con, summary_sql.CUSTOMER_SUMMARY_SQL)
