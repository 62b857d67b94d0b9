"""Plan shape: filters reach the scans, small dimensions are broadcast, no Python in the summary."""

from __future__ import annotations

import re

import pytest

from tillroll.config import SummaryConfig
from tillroll.operators.activity import customer_store_activity
from tillroll.operators.net_sales import net_sales_lines
from tillroll.sources.tables import read_sales_tables


def _explain(spark, df) -> str:
    utils = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def _scan(plan: str, table: str) -> str:
    m = re.search(rf"Location: InMemoryFileIndex \[[^\]]*/{table}\.parquet\]\n(.*?)\n\n", plan, re.S)
    assert m, table
    return m.group(1)


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.01")
    cfg = SummaryConfig()
    return _explain(spark, customer_store_activity(net_sales_lines(tables, cfg), cfg))


def test_filters_and_pruning_reach_the_fact_scans(plan):
    header, detail = _scan(plan, "sales_header"), _scan(plan, "sales_detail")
    for scan in (header, detail):
        assert "GreaterThanOrEqual(date_id,20240101)" in scan
        assert "LessThanOrEqual(date_id,20250331)" in scan
        assert "StringStartsWith(is_net_sales,Yes)" in scan
        assert "loaded_at" not in scan.split("ReadSchema:")[1]
    assert "Not(In(item_id, [29084,6417]))" in detail
    assert "quantity" not in detail.split("ReadSchema:")[1]


def test_dimensions_are_broadcast_one_shuffle_join_no_python(plan):
    def nodes(name: str) -> int:
        return len(re.findall(rf"^\(\d+\) {name}", plan, re.M))
    assert nodes("BroadcastExchange") >= 4
    assert nodes("BatchEvalPython") == 0 and nodes("ArrowEvalPython") == 0
    assert nodes("SortMergeJoin") == 1
    assert nodes("Expand") == 0


def test_receipts_are_counted_apart_from_the_join_partitioning(spark, data_dir):
    """A grouping that relied on the join's partitioning would keep Spark from splitting a hot receipt key."""
    from tillroll.operators.store_reports import store_spend_split
    tables = read_sales_tables(spark, f"{data_dir}/sf0.01")
    plan = _explain(spark, store_spend_split(net_sales_lines(tables, SummaryConfig())))
    keys = re.findall(r"^\(\d+\) Exchange\nInput.*?\nArguments: hashpartitioning\(([^)]*)\)", plan, re.M | re.S)
    assert any("store_name" in k and "groupingexpression" in k for k in keys), keys


def test_department_mix_broadcasts_the_map_and_shuffles_only_aggregates(spark, data_dir):
    from tillroll.operators.department_mix import department_spend_mix
    tables = read_sales_tables(spark, f"{data_dir}/sf0.01")
    plan = _explain(spark, department_spend_mix(net_sales_lines(tables, SummaryConfig()), tables))
    exchanges = re.findall(r"^\(\d+\) Exchange\nInput.*?\nArguments: hashpartitioning\(([^)]*)\)",
                           plan, re.M | re.S)
    keys = [e.split("#")[0] for e in exchanges]
    # The fact join, per-receipt and per-department partials, and the share window.
    assert keys.count("customer_id") == 3
    assert all(k in ("trx_key", "customer_id") for k in keys), keys
    assert len(re.findall(r"^\(\d+\) SortMergeJoin", plan, re.M)) == 1


def test_dimensions_are_broadcast_by_size_in_bytes(spark):
    from tillroll.operators.net_sales import bounded_broadcast, byte_sizes
    wide = spark.createDataFrame([(1, "é" * 50), (2, None)], "store_id int, store_name string")
    assert byte_sizes([wide, wide.limit(0)]) == [132, 0]
    plan = lambda limit: bounded_broadcast(wide, 132, limit)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" in plan(132) and "ResolvedHint" not in plan(131)


def _shuffles(spark, df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", _explain(spark, df), re.M))


def test_loaded_lines_are_shuffled_once(spark, data_dir):
    from tillroll.operators.activity import gathered
    from tillroll.plans.snapshots import first_purchases, receipt_days
    lines = net_sales_lines(read_sales_tables(spark, f"{data_dir}/sf0.001"), SummaryConfig())
    before = _shuffles(spark, lines)
    for compact in (receipt_days, first_purchases):
        assert _shuffles(spark, compact(gathered(lines, "trx_key"))) == before + 1


def test_snapshots_of_all_months_take_one_shuffle(spark):
    from datetime import date

    from tillroll.operators.summary import customer_summary_rows
    from tillroll.plans.snapshots import activity_by_month, month_starts, snapshot_config
    from tillroll.sources.schemas import NET_SALES_LINES
    configs = [snapshot_config(SummaryConfig(), m) for m in month_starts(date(2024, 7, 1), date(2025, 4, 1))]
    lines = spark.createDataFrame([], NET_SALES_LINES).repartition("customer_id")
    assert _shuffles(spark, customer_summary_rows(activity_by_month(lines, configs), configs[-1], as_of="as_of_date")) == 1


def test_history_is_built_with_one_shuffle(spark, scratch):
    import uuid

    from tillroll.sources.sales_history import SalesHistory
    history = SalesHistory(spark, f"history_{uuid.uuid4().hex}", scratch)
    assert _shuffles(spark, history.built([20240614], 2)) == 1


def test_cents_become_money_without_a_division(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from tillroll.operators.activity import from_cents
    cents = [0, -1, 199, 2**63 - 1, -2**63, None]
    money = spark.createDataFrame([(c,) for c in cents], "cents long").select(from_cents(F.col("cents")).alias("money"))
    assert money.dtypes == [("money", "decimal(28,2)")]
    assert [r[0] for r in money.collect()] == [None if c is None else Decimal(c).scaleb(-2) for c in cents]
    assert " / " not in money._jdf.queryExecution().optimizedPlan().toString()
