"""Tasks hold a bounded number of rows however large the tables are."""

from __future__ import annotations

import pytest

from fixtures import golden_rows, write_tables
from tillroll.functions import partitions
from tillroll.operators.activity import gathered
from tillroll.operators.audits import duplicate_profile
from tillroll.operators.net_sales import receipt_parts
from tillroll.plans import queries, summary_job
from tillroll.sources.tables import read_sales_tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 10)


def test_duplicates_are_counted_in_parts_that_do_not_grow(spark, small_tasks):
    rows = spark.range(1000).selectExpr("id % 900 a", "if(id % 2 = 0, null, 'x ') b")
    found = duplicate_profile(rows, "t")
    assert "RepartitionByExpression [a#" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("t", 1000, 900, 100, 100)]


def test_gathered_rows_are_spread_over_more_parts_as_they_grow(spark, small_tasks):
    rows = spark.range(1000).selectExpr("cast(id as string) customer_id", "id trx_key")
    assert gathered(rows, "trx_key", 1000).rdd.getNumPartitions() == 100
    assert gathered(rows, "trx_key", 2000).rdd.getNumPartitions() == 200


def test_segment_history_joins_the_sales_once(spark, data_dir, monkeypatch):
    def again(*_):
        raise AssertionError("the summary joined lines that the history has stored")
    monkeypatch.setattr(summary_job, "net_sales_lines", again)
    assert queries.segment_feature_drift(spark, f"{data_dir}/sf0.001").count() > 0


@pytest.mark.parametrize("name", ["department_spend_mix", "store_spend_split"])
def test_large_tables_are_joined_and_grouped_by_whole_receipts(spark, scratch, monkeypatch, name):
    rows = golden_rows()
    for table in ("sales_header", "sales_detail"):
        rows[table] = [(100 * copy + trx, *rest) for copy in range(20) for trx, *rest in rows[table]]
    write_tables(spark, scratch, rows)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    expected = getattr(queries, name)(spark, scratch)
    monkeypatch.setattr(partitions, "TASK_ROWS", 50)
    found = getattr(queries, name)(spark, scratch)
    (parts,) = receipt_parts(read_sales_tables(spark, scratch))
    assert parts == 17 and plan(found).count(", 17), REPARTITION_BY_NUM") == 2
    assert "groupingexpression" in plan(expected) and "groupingexpression" not in plan(found)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_a_very_large_group_is_left_for_spark_to_split(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 500)
    even = spark.range(20_000).selectExpr("id key")
    assert partitions.whole_group_parts(even, "key") == (40,)
    assert partitions.whole_group_parts(even.selectExpr("if(key < 1500, -1, key) key"), "key") == ()
    assert partitions.whole_group_parts(even.limit(900), "key") == ()
