"""The sales history by business date: late, repeated and simultaneous loads."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from compare import assert_same_rows, duck_connection
from tillroll.plans.queries import sales_history_load
from tillroll.sources.sales_history import SALES_HISTORY_SQL, SalesHistory, loaded_between
from tillroll.sources.tables import read_sales_tables

# Bounds of loads; the last ones are open.
LOADS = [(None, datetime(2024, 6, 1)), (datetime(2024, 6, 1), datetime(2025, 1, 1)), (datetime(2025, 1, 1), None)]


def new_history(spark, scratch):
    return SalesHistory(spark, f"history_{uuid.uuid4().hex}", scratch)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_loads_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same_rows(sales_history_load(spark, root), duck_connection(root), SALES_HISTORY_SQL)


def test_order_repeats_and_simultaneous_loads_change_nothing(spark, data_dir, scratch):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.001")
    history = new_history(spark, scratch)

    def load(bounds):
        history.load(tables.header.where(loaded_between(*bounds)), tables.detail.where(loaded_between(*bounds)))

    load(LOADS[2])
    with ThreadPoolExecutor(3) as at_once:
        list(at_once.map(load, [LOADS[0], LOADS[1], LOADS[0]]))
    assert_same_rows(history.read(), duck_connection(f"{data_dir}/sf0.001"), SALES_HISTORY_SQL)


def test_a_load_touches_only_its_dates(spark, data_dir, scratch):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.001")
    history = new_history(spark, scratch)

    def files():
        return {(r[0], r[1]) for r in history.read().selectExpr("date_id", "_metadata.file_path").distinct().collect()}

    assert history.read().count() == 0
    history.load(tables.header.limit(0), tables.detail.limit(0))
    assert history.read().count() == 0
    history.load(tables.header, tables.detail)
    before = files()
    day = min(before)[0]
    history.load(tables.header.where(f"date_id = {day}"), tables.detail.where("false"))
    assert {d for d, _ in before ^ files()} == {day}
