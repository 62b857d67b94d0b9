"""Segmentation on real tables: stable partitions and consistent reports."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tillroll.config import FEATURES, SegmentConfig, SummaryConfig
from tillroll.operators import segments as seg_reports
from tillroll.operators.features import complete_rows
from tillroll.operators.reports import approx_counts, customer_sketches
from tillroll.operators.store_reports import store_reach_approx
from tillroll.plans.segment_job import elbow_curve, mllib_segments, run_segmentation
from tillroll.plans.summary_job import run_summary
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables


@pytest.fixture(scope="module")
def segmented(spark, data_dir, tmp_path_factory):
    tables = read_sales_tables(spark, f"{data_dir}/sf0.01")
    store = TableStore(spark, str(tmp_path_factory.mktemp("seg")))
    run = run_summary(tables, SummaryConfig(), store)
    return run, run_segmentation(run.summary, SegmentConfig(), store)


def _z(pdf):
    x = pdf[list(FEATURES)].astype(float).to_numpy()
    sd = x.std(axis=0)
    return (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)


def test_segments_form_a_stable_partition(segmented):
    run, seg = segmented
    pdf = seg.segments.toPandas()
    assert len(pdf) == complete_rows(run.summary).count()
    assert set(pdf["cluster"]) == set(range(5))
    z, lab = _z(pdf), pdf["cluster"].to_numpy()
    centres = np.array([z[lab == c].mean(axis=0) for c in range(5)])
    d = ((z[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(z)), lab] <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_reports_agree(segmented):
    _, seg = segmented
    sizes = {r["cluster"]: r["customers"] for r in seg_reports.segment_sizes(seg.segments).collect()}
    profiles = {r["cluster"]: r for r in seg_reports.segment_profiles(seg.segments).collect()}
    centroids = {r["cluster"]: r for r in seg_reports.segment_centroids(seg.segments, seg.scaling).collect()}
    for c, n in sizes.items():
        assert profiles[c]["customers"] == n
        for f in FEATURES:
            assert math.isclose(profiles[c][f"avg_{f}"], centroids[c][f], rel_tol=1e-6, abs_tol=1e-6)
    scatter = seg_reports.segment_scatter(seg.segments).groupBy("cluster").sum("customers").collect()
    assert {r["cluster"]: r["sum(customers)"] for r in scatter} == sizes
    ranges = seg_reports.feature_ranges(seg_reports.segment_centroids(seg.segments, seg.scaling))
    assert all(r["centroid_range"] >= 0 for r in ranges.collect())
    for report in (seg_reports.segment_store_mix, seg_reports.segment_type_mix):
        mix = report(seg.segments).groupBy("cluster").sum("customers").collect()
        assert {r["cluster"]: r["sum(customers)"] for r in mix} == sizes


def test_elbow_curve_laws(spark, segmented):
    run, _ = segmented
    n = complete_rows(run.summary).count()
    curve = {r["k"]: r["inertia"] for r in elbow_curve(spark, run.summary, SegmentConfig()).collect()}
    assert sorted(curve) == list(range(1, 11))
    assert math.isclose(curve[1], n * len(FEATURES), rel_tol=1e-9)
    assert all(0 <= v <= curve[1] * (1 + 1e-9) for v in curve.values())


def test_mllib_segments_label_every_complete_row(segmented):
    run, _ = segmented
    out = mllib_segments(run.summary, SegmentConfig())
    assert out.count() == complete_rows(run.summary).count()
    assert {r["cluster"] for r in out.select("cluster").distinct().collect()} <= set(range(5))


def test_approximate_counts_within_bounds(segmented):
    run, _ = segmented
    lines = run.lines
    approx = {r["customer_id"]: r for r in approx_counts(customer_sketches(lines)).collect()}
    from pyspark.sql import functions as F
    exact = (lines.where("customer_id IS NOT NULL AND customer_id <> ''").groupBy("customer_id")
             .agg(F.countDistinct("trx_key").alias("v"), F.countDistinct("item_id").alias("i")).collect())
    errs = [abs(approx[r["customer_id"]]["visits_approx"] - r["v"]) / r["v"] for r in exact]
    errs += [abs(approx[r["customer_id"]]["items_approx"] - r["i"]) / r["i"] for r in exact]
    assert max(errs) <= 0.15 and sorted(errs)[int(len(errs) * 0.95)] <= 0.05
    reach = {r["store_name"]: r["customers_approx"] for r in store_reach_approx(lines).collect()}
    truth = (lines.where("customer_id IS NOT NULL AND customer_id <> ''").groupBy("store_name")
             .agg(F.countDistinct("customer_id").alias("n")).collect())
    for r in truth:
        tol = 0.05 * r["n"] if r["n"] >= 100 else 10
        assert abs(reach[r["store_name"]] - r["n"]) <= tol


def _stable(pdf, features=FEATURES) -> bool:
    z, lab = _z(pdf), pdf["cluster"].to_numpy()
    ks = sorted(set(lab))
    centres = np.array([z[lab == c].mean(axis=0) for c in ks])
    d = ((z[:, None, :] - centres[None]) ** 2).sum(axis=2)
    own = d[np.arange(len(z)), np.searchsorted(ks, lab)]
    return bool(np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12))


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_query_level_segmentation_outputs(spark, small):
    from tillroll.plans import queries as q
    segs = q.customer_segments(spark, small)
    pdf = segs.toPandas()
    assert _stable(pdf)
    members = q.segment_members(spark, small).toPandas()
    assert sorted(members["customer_id"]) == sorted(pdf.loc[pdf["cluster"] == 0, "customer_id"])
    centroids = q.segment_centroids(spark, small).toPandas().set_index("cluster")
    ranges = {r["feature"]: r["centroid_range"] for r in q.feature_ranges(spark, small).collect()}
    for f in FEATURES:
        means = pdf.groupby("cluster")[f].mean().astype(float)
        assert math.isclose(ranges[f], means.max() - means.min(), rel_tol=1e-6, abs_tol=1e-6)
        assert np.allclose(centroids.loc[means.index, f].to_numpy(), means.to_numpy(), rtol=1e-6, atol=1e-6)


def test_corrected_segments_are_stable(spark, small):
    from tillroll.plans import queries as q
    pdf = q.customer_segments_corrected(spark, small).toPandas()
    assert _stable(pdf)
    assert len(pdf) == complete_rows(q.customer_summary_corrected(spark, small)).count()


def test_csv_job_matches_direct_segmentation(spark, small):
    from tillroll.plans import queries as q
    direct = {r["customer_id"]: r["cluster"] for r in q.customer_segments(spark, small).collect()}
    via_csv = {r["customer_id"]: r["cluster"] for r in q.segments_csv_job(spark, small).collect()}
    assert via_csv == direct


def test_new_snapshot_is_scored_by_the_earlier_model(spark, small):
    from tillroll.plans import queries as q
    from tillroll.plans.segment_job import fit_segments
    earlier = q._run(spark, small, q.EARLIER_SNAPSHOT).summary
    scaling, fit = fit_segments(earlier, SegmentConfig())
    scored = q.assign_segments_new_snapshot(spark, small).toPandas()
    x = scored[list(FEATURES)].astype(float).to_numpy()
    z = (x - np.array(scaling.means)) / np.array(scaling.scales)
    z[:, np.array(scaling.stds) == 0] = 0.0
    d = ((z[:, None, :] - np.array(fit.centres)[None]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(z)), scored["cluster"].to_numpy()] <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    known = {r["customer_id"] for r in complete_rows(earlier).select("customer_id").collect()}
    assert all(row.returning == (row.customer_id in known) for row in scored.itertuples())


def test_a_constant_feature_has_scale_one_and_no_correlation(spark):
    from tillroll.operators.features import feature_correlation, scaling_stats
    rows = spark.range(0, 10_007, 1, 7).selectExpr("1.0D / 3 as flat", "cast(id % 17 as double) as other")
    stats = {r["feature"]: r for r in scaling_stats(rows, ("flat", "other")).collect()}
    assert (stats["flat"]["std"], stats["flat"]["scale"]) == (0.0, 1.0)
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in feature_correlation(rows, ("flat", "other")).collect()}
    assert corr[("flat", "flat")] is None and corr[("flat", "other")] is None and corr[("other", "other")] == 1.0
