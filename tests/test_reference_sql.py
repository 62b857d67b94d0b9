"""Spark plans against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_connection
from tillroll.config import SummaryConfig
from tillroll.operators import (audit_sql, audits, department_mix, feature_sql, features, reports,
                                store_reports)
from tillroll.operators import summary as S
from tillroll.operators import summary_sql
from tillroll.operators.net_sales import net_sales_filter_audit, orphan_lines
from tillroll.plans.summary_job import run_summary
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables

CFG = SummaryConfig()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request, spark, data_dir, tmp_path_factory):
    root = f"{data_dir}/{request.param}"
    tables = read_sales_tables(spark, root)
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    run = run_summary(tables, CFG, store)
    corrected = run_summary(tables, CFG.corrected(), store.child("corrected"))
    run.lines.persist()
    w = {"tables": tables, "run": run, "corrected": corrected, "con": duck_connection(root)}
    w["cases"] = _cases(w)
    yield w
    run.lines.unpersist()


def _cases(w):
    run, t = w["run"], w["tables"]
    act = run.activity
    matrix = features.feature_matrix(run.summary)
    return {
        "net_sales_lines": (run.lines, summary_sql.NET_SALES_LINES_SQL),
        "customer_store_activity": (act, summary_sql.CUSTOMER_STORE_ACTIVITY_SQL),
        "customer_summary": (run.summary, summary_sql.CUSTOMER_SUMMARY_SQL),
        "customer_summary_corrected": (w["corrected"].summary, summary_sql.CUSTOMER_SUMMARY_CORRECTED_SQL),
        "identified_summary": (S.identified_rows(run.summary), summary_sql.IDENTIFIED_SUMMARY_SQL),
        "anonymous_summary": (S.anonymous_rows(run.summary), summary_sql.ANONYMOUS_SUMMARY_SQL),
        "period_activity": (S.period_activity(act, CFG), summary_sql.PERIOD_ACTIVITY_SQL),
        "spend_mix": (S.spend_mix(act, CFG), summary_sql.SPEND_MIX_SQL),
        "visit_patterns": (S.visit_patterns(act, CFG), summary_sql.VISIT_PATTERNS_SQL),
        "growth_ratios": (S.growth_ratios(act, CFG), summary_sql.GROWTH_RATIOS_SQL),
        "store_ranking": (S.store_ranking(act), summary_sql.STORE_RANKING_SQL),
        "main_store": (S.main_store(act, CFG), summary_sql.MAIN_STORE_SQL),
        "main_store_by_store_total": (S.main_store_by_store_total(act, CFG),
                                      summary_sql.MAIN_STORE_BY_STORE_TOTAL_SQL),
        "customer_spread": (S.customer_spread(act), summary_sql.CUSTOMER_SPREAD_SQL),
        "top_spenders": (reports.top_spenders(S.identified_rows(run.summary)), summary_sql.TOP_SPENDERS_SQL),
        "customer_type_totals": (reports.customer_type_totals(run.summary), summary_sql.CUSTOMER_TYPE_TOTALS_SQL),
        "main_store_totals": (reports.main_store_totals(S.identified_rows(run.summary)),
                              summary_sql.MAIN_STORE_TOTALS_SQL),
        "sales_control_totals": (reports.sales_control_totals(run.lines, act, run.summary, CFG),
                                 summary_sql.SALES_CONTROL_TOTALS_SQL),
        "date_period_buckets": (reports.date_period_buckets(t.calendar, CFG), summary_sql.DATE_PERIOD_BUCKETS_SQL),
        "store_spend_split": (store_reports.store_spend_split(run.lines), audit_sql.STORE_SPEND_SPLIT_SQL),
        "store_discount_mix": (store_reports.store_discount_mix(run.lines), audit_sql.STORE_DISCOUNT_MIX_SQL),
        "store_period_growth": (store_reports.store_period_growth(run.lines, CFG), audit_sql.STORE_PERIOD_GROWTH_SQL),
        "department_spend_mix": (department_mix.department_spend_mix(run.lines, t),
                                 audit_sql.DEPARTMENT_SPEND_MIX_SQL),
        "net_sales_filter_audit": (net_sales_filter_audit(t, CFG), audit_sql.NET_SALES_FILTER_AUDIT_SQL),
        "orphan_line_quarantine": (orphan_lines(t), audit_sql.ORPHAN_LINE_QUARANTINE_SQL),
        "sales_duplicate_audit": (audits.sales_duplicate_audit(t.header, t.detail), audit_sql.SALES_DUPLICATE_AUDIT_SQL),
        "trx_key_reuse": (audits.trx_key_reuse(t.header), audit_sql.TRX_KEY_REUSE_SQL),
        "label_vocabulary_audit": (audits.label_vocabulary_audit(t.header, t.detail), audit_sql.LABEL_VOCABULARY_AUDIT_SQL),
        "late_arrivals": (audits.late_arrivals(t.detail), audit_sql.LATE_ARRIVALS_SQL),
        "cleaning_audit": (features.cleaning_audit(run.summary), feature_sql.CLEANING_AUDIT_SQL),
        "feature_matrix": (matrix, feature_sql.FEATURE_MATRIX_SQL),
        "feature_scaling_stats": (features.scaling_stats(matrix), feature_sql.FEATURE_SCALING_STATS_SQL),
        "standardized_features": (features.standardize(matrix, features.fit_scaling(matrix)),
                                  feature_sql.STANDARDIZED_FEATURES_SQL),
        "feature_correlation": (features.feature_correlation(matrix), feature_sql.FEATURE_CORRELATION_SQL),
        "scaled_variance": (features.scaled_variance(features.standardize(matrix, features.fit_scaling(matrix))),
                            feature_sql.SCALED_VARIANCE_SQL),
    }


CASES = ["net_sales_lines", "customer_store_activity", "customer_summary",
         "customer_summary_corrected", "identified_summary", "anonymous_summary",
         "period_activity", "spend_mix", "visit_patterns", "growth_ratios", "store_ranking",
         "main_store", "main_store_by_store_total", "customer_spread", "top_spenders",
         "customer_type_totals", "main_store_totals", "sales_control_totals",
         "date_period_buckets", "store_spend_split", "store_discount_mix", "store_period_growth",
         "department_spend_mix", "net_sales_filter_audit", "orphan_line_quarantine", "sales_duplicate_audit",
         "trx_key_reuse", "label_vocabulary_audit", "late_arrivals", "cleaning_audit",
         "feature_matrix", "feature_scaling_stats", "standardized_features",
         "feature_correlation", "scaled_variance"]


@pytest.mark.parametrize("case", CASES)
def test_matches_reference_sql(world, case):
    df, sql = world["cases"][case]
    assert_same_rows(df, world["con"], sql)
