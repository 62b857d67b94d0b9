"""Ready-to-run queries over a folder of point-of-sale tables.

Each function takes a Spark session and the folder holding the seven tables
(``{root}/{table}.parquet``) and returns a DataFrame.  They use the standard
parameters of :class:`~tillroll.config.SummaryConfig` and
:class:`~tillroll.config.SegmentConfig`.  Jobs that keep tables write them
under the session's shared folder (see :mod:`tillroll.sources.storage`), in a
namespace named after the input folder and the parameters, so a rerun
writes new folders there and earlier results stay readable.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import SegmentConfig, SummaryConfig
from tillroll.functions.dates import shift_months
from tillroll.operators import (audits, baskets, cohorts, department_mix, features, receipt_times, recommendations,
                                reports, segment_history, segments, store_bridge, store_reports, summary)
from tillroll.operators.net_sales import net_sales_filter_audit as filter_audit
from tillroll.operators.net_sales import net_sales_lines as lines_of
from tillroll.operators.net_sales import orphan_lines, receipt_parts
from tillroll.plans.incremental import ActivityState, delta_lines, split_load
from tillroll.plans.return_forecast import customer_return_forecast as forecast
from tillroll.plans.segment_job import (Segmentation, elbow_curve as sweep, fit_segments,
                                        mllib_segments, run_segmentation, score_snapshot,
                                        segment_csv_export)
from tillroll.plans.snapshots import history_lines, month_starts, summary_snapshots
from tillroll.plans.summary_job import SummaryRun, build_activity, run_summary
from tillroll.sources import csv_files
from tillroll.sources.sales_history import SalesHistory, loaded_between
from tillroll.sources.storage import TableStore, fingerprint
from tillroll.sources.tables import SalesTables, read_named_tables, read_sales_tables, register_tables
from tillroll.streaming.sales_stream import run_sales_stream, streamed_activity, streamed_summary

STANDARD = SummaryConfig()
CORRECTED = STANDARD.corrected()
SEGMENTS = SegmentConfig()


def _tables(spark: SparkSession, root: str) -> SalesTables:
    return read_sales_tables(spark, root)


def summary_store(spark: SparkSession, root: str, cfg: SummaryConfig) -> TableStore:
    """Where the summary job keeps its tables for these inputs and parameters."""
    return TableStore.for_run(spark, "summary", root.rstrip("/"), cfg.resolved())


def _run(spark: SparkSession, root: str, cfg: SummaryConfig = STANDARD) -> SummaryRun:
    return run_summary(_tables(spark, root), cfg, summary_store(spark, root, cfg))


def _activity(spark: SparkSession, root: str, cfg: SummaryConfig = STANDARD) -> DataFrame:
    _, activity = build_activity(_tables(spark, root), cfg, summary_store(spark, root, cfg))
    return activity


def _lines(spark: SparkSession, root: str, cfg: SummaryConfig = STANDARD) -> DataFrame:
    return lines_of(_tables(spark, root), cfg)


# --- lines and activity --------------------------------------------------------

def net_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Net sales lines in the window, resolved to date and store name."""
    return _lines(spark, root)


def customer_store_activity(spark: SparkSession, root: str) -> DataFrame:
    """The stored activity table per (customer_id, discount_level, store_name), latest visit first."""
    return _activity(spark, root).orderBy(F.desc("last_visit"), F.desc("total_spend"))


# --- the summary and its parts ---------------------------------------------------

def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """The 32-column customer summary, stored and delivered by total spend descending."""
    return summary.order_summary(_run(spark, root).summary)


def customer_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    """The summary with exact quotients, distinct diversity and main store by store total."""
    return summary.order_summary(_run(spark, root, CORRECTED).summary)


def identified_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.order_summary(summary.identified_rows(_run(spark, root).summary))


def anonymous_summary(spark: SparkSession, root: str) -> DataFrame:
    return summary.order_summary(summary.anonymous_rows(_run(spark, root).summary))


def period_activity(spark: SparkSession, root: str) -> DataFrame:
    return summary.period_activity(_activity(spark, root), STANDARD)


def spend_mix(spark: SparkSession, root: str) -> DataFrame:
    return summary.spend_mix(_activity(spark, root), STANDARD)


def visit_patterns(spark: SparkSession, root: str) -> DataFrame:
    return summary.visit_patterns(_activity(spark, root), STANDARD)


def growth_ratios(spark: SparkSession, root: str) -> DataFrame:
    return summary.growth_ratios(_activity(spark, root), STANDARD)


def store_ranking(spark: SparkSession, root: str) -> DataFrame:
    return summary.store_ranking(_activity(spark, root))


def main_store(spark: SparkSession, root: str) -> DataFrame:
    return summary.main_store(_activity(spark, root), STANDARD)


def main_store_by_store_total(spark: SparkSession, root: str) -> DataFrame:
    return summary.main_store_by_store_total(_activity(spark, root), STANDARD)


def customer_spread(spark: SparkSession, root: str) -> DataFrame:
    return summary.customer_spread(_activity(spark, root))


# --- reports over the summary ------------------------------------------------------

def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_spenders(summary.identified_rows(_run(spark, root).summary), k=100)


def customer_type_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_type_totals(_run(spark, root).summary)


def main_store_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.main_store_totals(summary.identified_rows(_run(spark, root).summary))


def sales_control_totals(spark: SparkSession, root: str) -> DataFrame:
    run = _run(spark, root)
    return reports.sales_control_totals(run.lines, run.activity, run.summary, run.config)


def date_period_buckets(spark: SparkSession, root: str) -> DataFrame:
    return reports.date_period_buckets(_tables(spark, root).calendar, STANDARD)


def customer_summary_approx_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_counts(reports.customer_sketches(_lines(spark, root)))


# --- store reports -------------------------------------------------------------------

def store_spend_split(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    parts = receipt_parts(tables)
    return store_reports.store_spend_split(lines_of(tables, STANDARD, parts=parts), whole_receipts=bool(parts))


def store_discount_mix(spark: SparkSession, root: str) -> DataFrame:
    return store_reports.store_discount_mix(_lines(spark, root))


def store_period_growth(spark: SparkSession, root: str) -> DataFrame:
    return store_reports.store_period_growth(_lines(spark, root), STANDARD)


def store_reach_approx(spark: SparkSession, root: str) -> DataFrame:
    return store_reports.store_reach_approx(_lines(spark, root))


def department_spend_mix(spark: SparkSession, root: str) -> DataFrame:
    tables = _tables(spark, root)
    parts = receipt_parts(tables)
    return department_mix.department_spend_mix(lines_of(tables, STANDARD, parts=parts), tables, whole_receipts=bool(parts))


def store_sales_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each store's sales change between two first quarters, by lost, new and returning customers.

    Reads the tables by catalog names; ``python -m tillroll.jobs store-sales-bridge`` takes other names and periods.
    """
    names = register_tables(spark, root, f"tillroll_{fingerprint(root.rstrip('/'))}")
    return store_bridge.store_sales_bridge(read_named_tables(spark, names))


# --- customers over time and items together -------------------------------------------------

def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs on at least ten common receipts, with how much more often than chance."""
    return baskets.items_bought_together(_lines(spark, root), summary_store(spark, root, STANDARD))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first purchase: how many still buy in each later month, and what they spend."""
    return cohorts.customer_cohort_retention(_lines(spark, root), STANDARD)


def customer_return_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each identified customer's probability of buying in the 30 days from 1 April 2025."""
    return forecast(_lines(spark, root), summary_store(spark, root, STANDARD), as_of=date(2025, 4, 1))


def _timed_lines(spark: SparkSession, root: str) -> DataFrame:
    return lines_of(_tables(spark, root), STANDARD, more=("trx_time",))


def spend_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Net spend and receipts per store and hour of the day."""
    return receipt_times.spend_by_hour(_timed_lines(spark, root))


def shared_cards(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty cards used at different stores within half an hour."""
    return receipt_times.shared_cards(_timed_lines(spark, root))


def repurchase_reminders(spark: SparkSession, root: str) -> DataFrame:
    """Items that a customer buys regularly and is due to buy again on 1 April 2025."""
    return receipt_times.repurchase_reminders(_lines(spark, root), as_of=date(2025, 4, 1))


def item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten items for each customer that they haven't bought, by what customers with similar purchases buy."""
    return recommendations.item_recommendations(_lines(spark, root), _tables(spark, root), summary_store(spark, root, STANDARD))


# --- audits of the raw tables -----------------------------------------------------------

def net_sales_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    return filter_audit(_tables(spark, root), STANDARD)


def orphan_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Lines with a broken reference, stored in their own table."""
    store = summary_store(spark, root, STANDARD)
    return store.write(orphan_lines(_tables(spark, root)), "orphan_lines")


def sales_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audits.sales_duplicate_audit(t.header, t.detail)


def trx_key_reuse(spark: SparkSession, root: str) -> DataFrame:
    return audits.trx_key_reuse(_tables(spark, root).header)


def label_vocabulary_audit(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return audits.label_vocabulary_audit(t.header, t.detail)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_arrivals(_tables(spark, root).detail)


# --- features ---------------------------------------------------------------------------

def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return features.cleaning_audit(_run(spark, root).summary)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_matrix(_run(spark, root).summary)


def feature_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    return features.scaling_stats(features.feature_matrix(_run(spark, root).summary))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    matrix = features.feature_matrix(_run(spark, root).summary)
    return features.standardize(matrix, features.fit_scaling(matrix))


def feature_correlation(spark: SparkSession, root: str) -> DataFrame:
    return features.feature_correlation(features.feature_matrix(_run(spark, root).summary))


def scaled_variance(spark: SparkSession, root: str) -> DataFrame:
    return features.scaled_variance(standardized_features(spark, root))


# --- segmentation -------------------------------------------------------------------------

def _segmentation(spark: SparkSession, root: str, cfg: SummaryConfig = STANDARD,
                  name: str = "customer_segments") -> Segmentation:
    run = _run(spark, root, cfg)
    return run_segmentation(run.summary, SEGMENTS, summary_store(spark, root, cfg), name)


def elbow_curve(spark: SparkSession, root: str) -> DataFrame:
    return sweep(spark, _run(spark, root).summary, SEGMENTS)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Complete identified customers with their k-means cluster (stored)."""
    return _segmentation(spark, root).segments


def customer_segments_corrected(spark: SparkSession, root: str) -> DataFrame:
    return _segmentation(spark, root, CORRECTED, "customer_segments_corrected").segments


def customer_segments_mllib(spark: SparkSession, root: str) -> DataFrame:
    return mllib_segments(_run(spark, root).summary, SEGMENTS)


def segment_members(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_members(customer_segments(spark, root), cluster=0)


def segment_sizes(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_sizes(customer_segments(spark, root))


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_profiles(customer_segments(spark, root))


def segment_centroids(spark: SparkSession, root: str) -> DataFrame:
    seg = _segmentation(spark, root)
    return segments.segment_centroids(seg.segments, seg.scaling)


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    seg = _segmentation(spark, root)
    return segments.feature_ranges(segments.segment_centroids(seg.segments, seg.scaling))


def segment_scatter(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_scatter(customer_segments(spark, root))


def segment_store_mix(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_store_mix(customer_segments(spark, root))


def segment_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_type_mix(customer_segments(spark, root))


# --- CSV exchange -----------------------------------------------------------------------------

def summary_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the summary as a new CSV folder and read it back."""
    path = summary_store(spark, root, STANDARD).new_folder("summary_csv")
    csv_files.write_summary_csv(_run(spark, root).summary, path)
    return csv_files.read_summary_csv(spark, path)


def segments_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Segment the exported summary CSV and write a new timestamped segments CSV folder."""
    started = datetime.now()
    exported = summary_csv_export(spark, root)
    store = summary_store(spark, root, STANDARD)
    path = segment_csv_export(exported, SEGMENTS, store.folder("segment_exports"), started)
    return csv_files.read_segments_csv(spark, path)


# --- incremental runs and history --------------------------------------------------------------

# Load boundary used to split the tables into a first load and a later one.
LOAD_CUTOFF = datetime(2025, 1, 15, 0, 0, 0)
FIRST_LOAD, SECOND_LOAD = 1, 2


def _incremental_state(spark: SparkSession, root: str, job: str):
    return ActivityState(TableStore.for_run(spark, job, root.rstrip("/"), STANDARD,
                                            LOAD_CUTOFF), STANDARD)


def activity_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Activity built from the first load, then merged with the later one by key."""
    tables = _tables(spark, root)
    state = _incremental_state(spark, root, "activity_merge")
    rows = tables.detail.count()
    state.merge(lines_of(split_load(tables, LOAD_CUTOFF), STANDARD), FIRST_LOAD, rows)
    state.merge(delta_lines(tables, STANDARD, LOAD_CUTOFF), SECOND_LOAD, rows)
    return state.activity()


def summary_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Summary built from the first load, then refreshed for the rows the later load touched."""
    tables = _tables(spark, root)
    state = _incremental_state(spark, root, "summary_refresh")
    for lines, load in ((lines_of(split_load(tables, LOAD_CUTOFF), STANDARD), FIRST_LOAD),
                        (delta_lines(tables, STANDARD, LOAD_CUTOFF), SECOND_LOAD)):
        summary_now = state.refresh_summary(state.merge(lines, load, tables.detail.count()), load)
    return summary_now


def sales_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The history of all receipt lines by business date, after a first load up to 2025 and one for each later month."""
    database = f"tillroll_{fingerprint(root.rstrip('/'))}"
    tables = read_named_tables(spark, register_tables(spark, root, database))
    folder = TableStore.for_run(spark, "sales_history", root.rstrip("/")).new_folder("load")
    history = SalesHistory(spark, f"{database}.sales_history_{folder[-32:]}", folder)
    last = max(filter(None, (t.agg(F.max("loaded_at")).first()[0] for t in (tables.header, tables.detail))), default=HISTORY_START)
    first, end = None, HISTORY_START
    while first is None or first <= last:
        new = loaded_between(first, end)
        history.load(tables.header.where(new), tables.detail.where(new))
        first, end = end, datetime.combine(shift_months(end.date(), 1), end.time())
    return history.read()


# Rows that reached the warehouse before this time come in the first load of the sales history.
HISTORY_START = datetime(2025, 1, 1)


def customer_summary_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The summary recomputed at each month start from 2024-07-01 to 2025-04-01."""
    return summary_snapshots(_tables(spark, root), STANDARD, _snapshot_store(spark, root), SNAPSHOT_MONTHS)


def _snapshot_store(spark: SparkSession, root: str) -> TableStore:
    return TableStore.for_run(spark, "summary_snapshots", root.rstrip("/"), STANDARD)


SNAPSHOT_MONTHS = month_starts(date(2024, 7, 1), date(2025, 4, 1))


def _labelled_history(spark: SparkSession, root: str):
    """All monthly snapshots labelled with the segments of the current summary, and their model.

    The newest snapshot's window is the summary's own, so both are made from the same stored lines.
    """
    tables, store, history = _tables(spark, root), summary_store(spark, root, STANDARD), _snapshot_store(spark, root)
    lines = history_lines(tables, STANDARD, history, SNAPSHOT_MONTHS)
    seg = run_segmentation(run_summary(tables, STANDARD, store, lines=lines).summary, SEGMENTS, store, "customer_segments")
    snapshots = summary_snapshots(tables, STANDARD, history, SNAPSHOT_MONTHS, lines)
    rows = segment_history.label_snapshots(snapshots, seg.scaling, seg.fit, SEGMENTS)
    return store.write(rows, "labelled_snapshots"), seg.fit


def segment_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each segment's average customer changes from month to month, feature by feature."""
    labelled, fit = _labelled_history(spark, root)
    return segment_history.segment_feature_drift(labelled, SNAPSHOT_MONTHS, fit, SEGMENTS)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How many customers move from one segment to another each month."""
    return segment_history.segment_migration(_labelled_history(spark, root)[0])


# The earlier snapshot a segmentation model is fitted on before scoring the current summary.
EARLIER_SNAPSHOT = replace(STANDARD, window_end=datetime(2024, 12, 31).date(),
                           as_of=datetime(2025, 1, 1, 12, 0, 0))


def assign_segments_new_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Score the current summary with scaling and centres fitted on the 2025-01-01 snapshot."""
    earlier = _run(spark, root, EARLIER_SNAPSHOT).summary
    scaling, fit = fit_segments(earlier, SEGMENTS)
    later = _run(spark, root).summary
    return score_snapshot(later, features.complete_rows(earlier), scaling, fit, SEGMENTS)


# --- streaming -------------------------------------------------------------------------------------

def _stream(spark: SparkSession, root: str, keep: str):
    store = TableStore.for_run(spark, f"stream_{keep}", root.rstrip("/"), STANDARD)
    return store, run_sales_stream(spark, root, _tables(spark, root), store, STANDARD, keep)


def streaming_net_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Net sales lines kept current by a restartable stream over both sales tables."""
    _, sink = _stream(spark, root, "lines")
    return sink.lines()


def streaming_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _stream(spark, root, "activity")
    return streamed_activity(store, STANDARD)


def streaming_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    store, _ = _stream(spark, root, "summary")
    return streamed_summary(store, STANDARD)
