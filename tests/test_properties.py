"""Generated sales tables: the Spark summary equals its SQL statement and obeys its laws.

The tables are random but small, and lean on the awkward cases: trailing
spaces, blank, space-only and NULL ids, NULL levels, unknown stores, a store
name shared by two ids, receipt keys reused on other days, copied rows,
refunds, days missing from the calendar and sales on period cut-offs.  All
values are made up for the tests.
"""

from __future__ import annotations

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from tillroll.config import SummaryConfig
from tillroll.functions.dates import date_id_of, shift_months
from tillroll.operators import summary_sql
from tillroll.operators.segments import for_display
from tillroll.plans.summary_job import run_summary
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables

DATES = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(2024, 4, 1),
         date(2024, 4, 2), date(2024, 6, 15), date(2024, 10, 1), date(2024, 10, 2),
         date(2025, 1, 1), date(2025, 1, 2), date(2025, 3, 31), date(2025, 4, 1)]
IDS = ["A", "A ", "B", "007", "", " ", None]
FLAGS = ["Yes", "Yes ", "No", None]
DISCOUNTS = ["No Discount", "No Discount ", "Fare Point", "Seniors Discount", "Coupon", None]
PRICES = ["REG", "REG ", "SALE", None]
ITEMS = [1, 2, 3, 6417, 29084, 8, 77]

header = st.tuples(st.integers(1, 12), st.sampled_from(DATES), st.sampled_from(IDS),
                   st.sampled_from([0, 1, None]), st.sampled_from([1, 2, 3, None, 999]),
                   st.sampled_from(FLAGS))
line = st.tuples(st.integers(1, 12), st.sampled_from(DATES), st.sampled_from(ITEMS),
                 st.integers(-3000, 9000), st.sampled_from(DISCOUNTS), st.sampled_from(PRICES),
                 st.sampled_from(FLAGS))

LOADED = datetime(2025, 4, 2)


def _write(folder: str, headers, lines) -> None:
    def save(name, cols):
        pq.write_table(pa.table(cols), f"{folder}/{name}.parquet")

    save("sales_header", {
        "trx_key": pa.array([h[0] for h in headers], pa.int64()),
        "date_id": pa.array([date_id_of(h[1]) for h in headers], pa.int32()),
        "store_id": pa.array([h[4] for h in headers], pa.int32()),
        "register_no": pa.array([1] * len(headers), pa.int32()),
        "customer_id": pa.array([h[2] for h in headers], pa.string()),
        "discount_level": pa.array([h[3] for h in headers], pa.int32()),
        "is_net_sales": pa.array([h[5] for h in headers], pa.string()),
        "trx_time": pa.array([LOADED] * len(headers), pa.timestamp("us")),
        "loaded_at": pa.array([LOADED] * len(headers), pa.timestamp("us"))})
    save("sales_detail", {
        "trx_key": pa.array([x[0] for x in lines], pa.int64()),
        "date_id": pa.array([date_id_of(x[1]) for x in lines], pa.int32()),
        "line_no": pa.array(list(range(1, len(lines) + 1)), pa.int32()),
        "item_id": pa.array([x[2] for x in lines], pa.int64()),
        "quantity": pa.array([Decimal("1.000")] * len(lines), pa.decimal128(9, 3)),
        "amount": pa.array([Decimal(x[3]) / 100 for x in lines], pa.decimal128(18, 2)),
        "discount_type": pa.array([x[4] for x in lines], pa.string()),
        "price_type": pa.array([x[5] for x in lines], pa.string()),
        "is_net_sales": pa.array([x[6] for x in lines], pa.string()),
        "loaded_at": pa.array([LOADED] * len(lines), pa.timestamp("us"))})
    days = [date(2023, 12, 1) + timedelta(days=i) for i in range(560)]
    days = [d for d in days if d != date(2024, 2, 29)]
    save("fiscal_calendar", {
        "date_id": pa.array([date_id_of(d) for d in days], pa.int32()),
        "calendar_date": pa.array(days, pa.date32()),
        "fiscal_year": pa.array([2024] * len(days), pa.int32()),
        "fiscal_period": pa.array([1] * len(days), pa.int32()),
        "fiscal_week": pa.array([1] * len(days), pa.int32()),
        "day_name": pa.array([d.strftime("%a") for d in days], pa.string())})
    save("stores", {"store_id": pa.array([1, 2, 3], pa.int32()),
                    "store_name": ["North", "North ", "South"], "region": ["E", "E", "W"],
                    "opened_on": pa.array([date(2000, 1, 1)] * 3, pa.date32()),
                    "closed_on": pa.array([None] * 3, pa.date32())})
    save("item_detail", {"item_id": pa.array([1, 2, 3, 6417, 29084, 8], pa.int64()),
                         "subdepartment_id": pa.array([10, 10, 20, 10, 10, 30], pa.int32()),
                         "item_description": ["a", "b", "c", "d", "e", "f"],
                         "upc": ["1", "2", "3", "4", "5", "6"],
                         "unit_size": pa.array([None] * 6, pa.string())})
    save("subdepartment", {"subdepartment_id": pa.array([10, 20], pa.int32()),
                           "department_id": pa.array([100, 100], pa.int32()),
                           "subdepartment_name": ["x", "y "]})
    save("department", {"department_id": pa.array([100], pa.int32()),
                        "department_name": ["Fresh"]})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(headers=st.lists(header, min_size=1, max_size=25),
       lines=st.lists(line, min_size=1, max_size=60))
def test_generated_tables(spark, headers, lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Copies of a receipt are identical rows, as the header table promises.
    dedup = {}
    for h in headers:
        dedup.setdefault((h[0], h[1]), h)
    headers = [dedup[(h[0], h[1])] for h in headers]
    _write(folder, headers, lines)
    tables = read_sales_tables(spark, folder)
    cfg = SummaryConfig()
    run = run_summary(tables, cfg, TableStore(spark, f"{folder}/store"))
    con = duck_connection(folder)
    assert_same_rows(run.activity, con, summary_sql.CUSTOMER_STORE_ACTIVITY_SQL)
    assert_same_rows(run.summary, con, summary_sql.CUSTOMER_SUMMARY_SQL)
    corrected = run_summary(tables, cfg.corrected(), TableStore(spark, f"{folder}/corrected"))
    assert_same_rows(corrected.summary, con, summary_sql.CUSTOMER_SUMMARY_CORRECTED_SQL)

    rows = run.summary.collect()
    for r in rows:
        assert r["last_6m_spend"] == r["last_3m_spend"] + r["prior_3m_spend"]
        assert r["days_since_first_visit"] == r["days_since_last_visit"] + r["tenure_days"]
    ids = [r["customer_id"] for r in rows if r["customer_id"] != ""]
    assert len(ids) == len(set(ids))
    line_spend = run.lines.where(F.col("customer_id").isNotNull()).agg(F.sum("amount")).first()[0]
    assert sum((r["total_spend"] for r in rows), Decimal(0)) == (line_spend or Decimal(0))


def test_result_does_not_depend_on_partitioning(spark, data_dir, scratch):
    tables = read_sales_tables(spark, f"{data_dir}/odd")
    shuffled = tables.with_facts(tables.header.repartition(7), tables.detail.repartition(13))
    a = run_summary(tables, SummaryConfig(), TableStore(spark, f"{scratch}/a")).summary
    b = run_summary(shuffled, SummaryConfig(), TableStore(spark, f"{scratch}/b")).summary
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_months_shift_to_the_last_day_of_a_shorter_month():
    clock = datetime(2024, 5, 31, 12)
    assert shift_months(clock, -3) == datetime(2024, 2, 29, 12)
    assert shift_months(clock, -6) == datetime(2023, 11, 30, 12)
    assert shift_months(shift_months(clock, -3), -3) == datetime(2023, 11, 29, 12)
    assert shift_months(datetime(2024, 12, 31), 2) == datetime(2025, 2, 28)


def test_reports_are_rounded_for_display_only(spark):
    report = spark.createDataFrame([(1, 2.34567, "a"), (2, None, None)], "cluster int, mean double, name string")
    assert [tuple(r) for r in for_display(report, 1).collect()] == [(1, 2.3, "a"), (2, None, None)]
