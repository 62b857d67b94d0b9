"""The summary rules on a hand-sized fixture whose results are worked out by hand."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from fixtures import GOLDEN_SUMMARY, golden_rows, write_tables
from tillroll.config import SummaryConfig
from tillroll.operators.features import cleaning_audit
from tillroll.operators.net_sales import net_sales_filter_audit, orphan_lines
from tillroll.plans.summary_job import run_summary
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables

COLUMNS = ("main_store", "customer_type", "total_spend", "total_visits", "full_price_spend",
           "full_price_pct", "senior_spend", "loyalty_spend", "other_discount_spend",
           "sale_price_spend", "last_visit", "days_since_last_visit", "first_visit",
           "days_since_first_visit", "tenure_days", "avg_days_between_visits",
           "avg_spend_per_visit", "basket_diversity", "last_3m_spend", "prior_3m_spend",
           "last_6m_spend", "prior_6m_spend", "last_3m_visits", "prior_3m_visits",
           "spend_growth_3m", "spend_growth_6m", "visit_growth_3m")


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(spark, folder, golden_rows())
    return read_sales_tables(spark, folder)


def _key(row):
    return row["customer_id"] if row["customer_id"] else ("", row["main_store"])


def _check(row, expected):
    for col, want in zip(COLUMNS, expected):
        got = row[col]
        if isinstance(got, Decimal):
            assert got == Decimal(want), (col, got, want)
        elif isinstance(got, float) or isinstance(want, float):
            assert got is not None and want is not None and math.isclose(got, want, rel_tol=1e-12), (col, got, want)
        elif hasattr(got, "isoformat"):
            assert got.isoformat() == want, (col, got, want)
        else:
            assert got == want, (col, got, want)


def test_summary_matches_hand_worked_values(spark, golden, scratch):
    run = run_summary(golden, SummaryConfig(), TableStore(spark, scratch))
    rows = {_key(r): r for r in run.summary.collect()}
    assert set(rows) == set(GOLDEN_SUMMARY)
    for key, expected in GOLDEN_SUMMARY.items():
        _check(rows[key], expected)


def test_delivery_order_is_by_spend_descending(spark, golden, scratch):
    from tillroll.operators.summary import order_summary
    run = run_summary(golden, SummaryConfig(), TableStore(spark, scratch))
    spends = [r["total_spend"] for r in order_summary(run.summary).collect()]
    assert spends == sorted(spends, reverse=True)
    assert [float(s) for s in spends] == [100, 50, 18, 6, 4, 0]


def test_corrections(spark, golden, scratch):
    run = run_summary(golden, SummaryConfig().corrected(), TableStore(spark, scratch))
    rows = {_key(r): r for r in run.summary.collect()}
    a, b, d = rows["A"], rows["B"], rows["D"]
    assert math.isclose(a["avg_days_between_visits"], 325 / 3)
    assert a["visit_growth_3m"] == -0.5
    assert a["basket_diversity"] == 3
    assert b["main_store"] == "North" and b["customer_type"] == "Staff"
    assert b["avg_days_between_visits"] == 9.5
    assert b["basket_diversity"] == 1
    assert d["basket_diversity"] == 1


def test_null_id_is_in_activity_but_not_in_summary(spark, golden, scratch):
    run = run_summary(golden, SummaryConfig(), TableStore(spark, scratch))
    ids = [r["customer_id"] for r in run.activity.collect()]
    assert None in ids
    assert None not in [r["customer_id"] for r in run.summary.collect()]


def test_cleaning_audit_counts(spark, golden, scratch):
    run = run_summary(golden, SummaryConfig(), TableStore(spark, scratch))
    audit = cleaning_audit(run.summary).first().asDict()
    assert audit == {"summary_rows": 6, "identified_rows": 4, "complete_rows": 3, "removed_rows": 1}


def test_filter_audit_gives_each_line_one_reason(spark, golden):
    got = {r["reason"]: r["lines"] for r in net_sales_filter_audit(golden, SummaryConfig()).collect()}
    assert got == {"kept": 15, "line_not_net": 1, "excluded_item": 2, "unknown_item": 1,
                   "no_department": 1, "no_subdepartment": 1, "no_header": 1,
                   "header_not_net": 1, "outside_window": 1, "unknown_store": 1}
    assert sum(got.values()) == len(golden_rows()["sales_detail"])


def test_orphan_lines_name_the_first_broken_reference(spark, golden):
    got = sorted((r["trx_key"], r["item_id"], r["reason"]) for r in orphan_lines(golden).collect())
    assert got == [(4, 1, "no_header"), (4, 7, "unknown_item"), (4, 8, "no_department"),
                   (4, 9, "no_subdepartment"), (16, 1, "unknown_store")]


def test_collation_ignores_case(spark, tmp_path_factory, scratch):
    rows = golden_rows()
    # Made-up variants: a lower-case net flag on A's first receipt, a lower-case store name.
    rows["sales_header"] = [(r[0], *r[1:6], "yes" if r[0] == 1 else r[6], *r[7:])
                            for r in rows["sales_header"]]
    rows["stores"] = rows["stores"] + [(3, "north", "East", rows["stores"][0][3], None)]
    rows["sales_header"] = [r if r[0] != 16 else (*r[:2], 3, *r[3:]) for r in rows["sales_header"]]
    folder = str(tmp_path_factory.mktemp("golden_case"))
    tables = read_sales_tables(spark, write_tables(spark, folder, rows))
    plain = {_key(r): r for r in run_summary(tables, SummaryConfig(), TableStore(spark, f"{scratch}/p")).summary.collect()}
    folded = {_key(r): r for r in run_summary(tables, SummaryConfig(collation="UTF8_LCASE_RTRIM"),
                                              TableStore(spark, f"{scratch}/f")).summary.collect()}
    assert plain["A"]["total_spend"] == Decimal("35") + Decimal("99")
    assert folded["A"]["total_spend"] == Decimal("50") + Decimal("99")
    assert folded["A"]["total_visits"] == plain["A"]["total_visits"] + 1
