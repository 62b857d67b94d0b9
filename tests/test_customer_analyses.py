"""Baskets, cohorts, the store bridge, the forecast and segment history: reference SQL, brute force and their laws."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from tillroll import jobs
from tillroll.config import SegmentConfig, SummaryConfig
from tillroll.operators import baskets, cohorts, receipt_times, segment_history, store_bridge
from tillroll.operators.net_sales import net_sales_lines
from tillroll.operators.segments import segment_centroids
from tillroll.plans.return_forecast import customer_return_forecast
from tillroll.plans.segment_job import run_segmentation
from tillroll.plans.snapshots import summary_snapshots
from tillroll.plans.summary_job import run_summary
from tillroll.sources.schemas import NET_SALES_LINES
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import TABLE_ORDER, read_named_tables, read_sales_tables, register_tables

CFG, SEGMENTS = SummaryConfig(), SegmentConfig()


def made_up_lines(spark, rows):
    """Net sales lines with the given receipt, item, day, customer and amount; the rest is the same everywhere."""
    full = [(trx, 20240101, 1, item, day, customer, 0, "S", Decimal(amount), None, None) for trx, item, day, customer, amount in rows]
    return spark.createDataFrame(full, NET_SALES_LINES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_results_match_reference_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    tables, con = read_sales_tables(spark, root), duck_connection(root)
    lines = net_sales_lines(tables, CFG).persist()
    assert_same_rows(baskets.items_bought_together(lines, TableStore(spark, scratch)), con, baskets.ITEMS_BOUGHT_TOGETHER_SQL)
    assert_same_rows(cohorts.customer_cohort_retention(lines, CFG), con, cohorts.CUSTOMER_COHORT_RETENTION_SQL)
    assert_same_rows(store_bridge.store_sales_bridge(tables), con, store_bridge.STORE_SALES_BRIDGE_SQL)
    lines.unpersist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_times_and_rhythm_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    lines, con = net_sales_lines(read_sales_tables(spark, root), CFG, more=("trx_time",)).persist(), duck_connection(root)
    assert_same_rows(receipt_times.spend_by_hour(lines), con, receipt_times.SPEND_BY_HOUR_SQL)
    assert_same_rows(receipt_times.shared_cards(lines), con, receipt_times.SHARED_CARDS_SQL)
    assert_same_rows(receipt_times.repurchase_reminders(lines, date(2025, 4, 1)), con, receipt_times.REPURCHASE_REMINDERS_SQL)
    lines.unpersist()


def test_cards_used_around_midnight_are_found(spark):
    rows = [(1, "A", "S", datetime(2024, 5, 1, 23, 50)), (2, "A", "T", datetime(2024, 5, 2, 0, 20)),  # exactly 30 minutes
            (3, "B", "S", datetime(2024, 5, 1, 9, 0)), (4, "B", "T", datetime(2024, 5, 1, 9, 30, 1)), (5, "B", "S", datetime(2024, 5, 1, 9, 1))]
    lines = spark.createDataFrame([(t, 20240501, c, s, time, Decimal(2)) for t, c, s, time in rows],
                                  "trx_key long, date_id int, customer_id string, store_name string, trx_time timestamp_ntz, amount decimal(18,2)")
    # Receipt 5 is within half an hour of receipt 4.
    assert {tuple(r)[:4] for r in receipt_times.shared_cards(lines).collect()} == {("A", 2, 2, 2), ("B", 3, 2, 2)}


@pytest.mark.parametrize("chunk", [3, 200])
def test_pairs_of_long_receipts_equal_brute_force(spark, scratch, monkeypatch, chunk):
    monkeypatch.setattr(baskets, "CHUNK_ITEMS", chunk)
    receipts = {1: range(40), 2: range(20, 60), 3: [1, 2, 3], 4: [2], 5: range(0, 60, 3)}
    lines = made_up_lines(spark, [(t, i, date(2024, 1, 1), "A", 1) for t, items in receipts.items() for i in items] + [
        (1, 7, date(2024, 1, 1), "A", 1), (6, None, date(2024, 1, 1), "A", 1)])
    counts = Counter(i for items in receipts.values() for i in items)
    both = Counter(p for items in receipts.values() for p in combinations(sorted(items), 2))
    want = {(a, b): (n, counts[a], counts[b], n * 5 / (counts[a] * counts[b])) for (a, b), n in both.items() if n >= 2}
    found = {(r[0], r[1]): tuple(r)[2:] for r in baskets.items_bought_together(lines, TableStore(spark, scratch), 2).collect()}
    assert found.keys() == want.keys()
    assert all(found[p] == pytest.approx(want[p]) for p in want)


def test_cohorts_keep_months_without_buyers(spark):
    lines = made_up_lines(spark, [(1, 1, date(2024, 11, 5), "A", 5), (2, 1, date(2025, 1, 9), "A", -2), (3, 1, date(2024, 11, 30), "B", 1),
                                  (4, 1, date(2025, 3, 1), "C", 4), (5, 1, date(2025, 2, 1), " ", 9), (6, 1, date(2025, 2, 1), None, 9)])
    rows = sorted(tuple(r) for r in cohorts.customer_cohort_retention(lines, CFG).collect())
    november = [(r[2], r[3], r[4], r[5], int(r[6])) for r in rows if r[0] == date(2024, 11, 1)]
    assert november == [(0, 2, 2, 1.0, 6), (1, 2, 0, 0.0, 0), (2, 2, 1, 0.5, -2), (3, 2, 0, 0.0, 0), (4, 2, 0, 0.0, 0)]
    assert len(rows) == 6
    assert cohorts.customer_cohort_retention(made_up_lines(spark, []), CFG).count() == 0


def test_forecast_beats_the_base_rate_and_ignores_later_sales(spark, data_dir, scratch):
    tables, as_of = read_sales_tables(spark, f"{data_dir}/sf0.01"), date(2025, 4, 1)
    longer = net_sales_lines(tables, replace(CFG, window_end=date(2025, 4, 30))).persist()
    known = longer.where(F.col("sale_date") < F.lit(as_of))
    forecast = {r[0]: r[1] for r in customer_return_forecast(known, TableStore(spark, scratch), as_of).collect()}
    came = {r[0] for r in longer.where(F.col("sale_date") >= F.lit(as_of)).select("customer_id").distinct().collect()}
    customers = known.where("trim(customer_id) <> ''").select("customer_id").distinct().count()
    share = sum(c in came for c in forecast) / len(forecast)
    error = sum((p - (c in came)) ** 2 for c, p in forecast.items()) / len(forecast)
    assert len(forecast) == customers and error <= 0.9 * share * (1 - share)
    again = {r[0]: r[1] for r in customer_return_forecast(longer, TableStore(spark, scratch), as_of).collect()}
    assert again == pytest.approx(forecast)
    one_visit = made_up_lines(spark, [(1, 1, date(2025, 3, 30), "A", 5)])
    assert [tuple(r) for r in customer_return_forecast(one_visit, TableStore(spark, scratch), as_of).collect()] == [("A", 0.5)]


def test_segment_history_ends_at_the_fitted_centres(spark, data_dir, scratch):
    tables, store = read_sales_tables(spark, f"{data_dir}/sf0.01"), TableStore(spark, scratch)
    months = [date(2025, 2, 1), date(2025, 3, 1), date(2025, 4, 1)]
    model = run_segmentation(run_summary(tables, CFG, store).summary, SEGMENTS, store)
    labelled = store.write(segment_history.label_snapshots(
        summary_snapshots(tables, CFG, store, months), model.scaling, model.fit, SEGMENTS), "labelled")
    drift = {(r["as_of_date"], r["cluster"], r["feature"]): r for r in
             segment_history.segment_feature_drift(labelled, months, model.fit, SEGMENTS).collect()}
    assert len(drift) == 3 * SEGMENTS.k * len(SEGMENTS.features)
    for row in segment_centroids(model.segments, model.scaling).collect():
        for feature in SEGMENTS.features:
            now, before = drift[months[2], row["cluster"], feature], drift[months[1], row["cluster"], feature]
            assert now["centre"] == pytest.approx(row[feature], rel=1e-6, abs=1e-9)
            assert now["change"] == pytest.approx(now["centre"] - before["centre"])
    assert all(r["change"] is None for (month, _, _), r in drift.items() if month == months[0])
    moves = segment_history.segment_migration(labelled).collect()
    arrived, left = Counter(), Counter()
    for r in moves:
        arrived[r["as_of_date"], r["to_cluster"]] += r["customers"]
        if r["from_cluster"] is not None:
            left[r["as_of_date"], r["from_cluster"]] += r["share"]
    feature = SEGMENTS.features[0]
    assert arrived == {(m, c): r["customers"] for (m, c, f), r in drift.items() if f == feature and m > months[0] and r["customers"]}
    assert all(share == pytest.approx(1) for share in left.values())


def test_jobs_run_from_catalog_tables_and_read_only_their_dates(spark, data_dir, capsys):
    root, database = f"{data_dir}/sf0.001", f"pos_{datetime.now():%H%M%S%f}"
    names = register_tables(spark, root, database)
    assert register_tables(spark, root, database) == names
    for fact in ("sales_header", "sales_detail"):
        spark.table(names[fact]).write.partitionBy("date_id").saveAsTable(f"{database}.{fact}_by_date")
        names[fact] += "_by_date"
    tables = read_named_tables(spark, names)
    capsys.readouterr()
    store_bridge.store_sales_bridge(tables).explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters: [" in line]
    assert len(filters) >= 2 and all("date_id" in line for line in filters), filters
    summary = run_summary(tables, CFG, TableStore.for_run(spark, "named", database)).summary
    assert summary.exceptAll(run_summary(read_sales_tables(spark, root), CFG, TableStore.for_run(spark, "files", database)).summary).isEmpty()
    jobs.main(["store-sales-bridge", "--database", database, "--table", f"sales_header={names['sales_header']}",
               "--base", "2024-07-01", "2024-07-31", "--current", "2024-09-01", "2024-09-30", "--save-as", f"{database}.bridge"])
    assert "returning_change" in capsys.readouterr().out
    spend = net_sales_lines(tables, SummaryConfig(date(2024, 9, 1), date(2024, 9, 30))).agg(F.sum("amount")).first()[0]
    assert spark.table(f"{database}.bridge").agg(F.sum("current_spend")).first()[0] == spend
    with pytest.raises(SystemExit):
        jobs.main(["summary", "--table", "receipts=x"])
    assert set(names) == set(TABLE_ORDER)
