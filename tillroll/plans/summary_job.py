"""The customer summary job.

Steps: resolve dimensions -> net sales lines -> activity table (stored, so
the roll-ups and reports read it instead of recomputing the join) -> summary
rows (stored in a new folder).  Rerunning after a
stop rebuilds the same tables from the same inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillroll.config import SummaryConfig
from tillroll.functions.dates import Periods
from tillroll.operators.activity import (activity_from_keyed, customer_store_activity,
                                         receipt_and_item_rows)
from tillroll.operators.net_sales import net_sales_lines, resolve_dimensions
from tillroll.operators.summary import customer_summary_rows, item_counts_from_keyed
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import SalesTables


@dataclass(frozen=True)
class SummaryRun:
    """Outputs of one summary run; ``activity`` and ``summary`` are stored tables."""

    config: SummaryConfig
    lines: DataFrame
    activity: DataFrame
    summary: DataFrame


def build_activity(tables: SalesTables, cfg: SummaryConfig, store: TableStore,
                   name: str = "customer_store_activity", lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Net sales lines (or the given ones) and the stored activity table built from them."""
    if lines is None:
        lines = net_sales_lines(tables, cfg, resolve_dimensions(tables, cfg))
    activity = store.write(customer_store_activity(lines, cfg), name)
    return lines, activity


def run_summary(tables: SalesTables, cfg: SummaryConfig, store: TableStore,
                summary_name: str = "customer_summary", lines: DataFrame | None = None) -> SummaryRun:
    """Build and store the activity table and the customer summary.

    ``lines`` are the net sales lines of ``cfg``, if a job has them already.

    With distinct basket diversity the keyed receipt and item rows are kept
    as well; both the activity and the distinct item counts derive from
    them, so the detail-to-receipt join still runs once.
    """
    cfg = cfg.resolved()
    if cfg.diversity != "distinct":
        lines, activity = build_activity(tables, cfg, store, lines=lines)
        summary = store.write(customer_summary_rows(activity, cfg), summary_name)
        return SummaryRun(cfg, lines, activity, summary)
    if lines is None:
        lines = net_sales_lines(tables, cfg, resolve_dimensions(tables, cfg))
    keyed = store.write(receipt_and_item_rows(lines, Periods.from_as_of(cfg.as_of)),
                          "activity_state")
    activity = store.write(activity_from_keyed(keyed), "customer_store_activity")
    rows = customer_summary_rows(activity, cfg, item_counts=item_counts_from_keyed(keyed))
    summary = store.write(rows, summary_name)
    return SummaryRun(cfg, lines, activity, summary)
