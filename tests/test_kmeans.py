"""k-means and scaling: a hand-sized fixture and invariants checked with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators import kmeans
from tillroll.operators.features import (feature_correlation, fit_scaling, scaled_variance,
                                         standardize, z_name)
from tillroll.operators.kmeans import assign, fit_kmeans

# Four points on a line and a constant column, made up for the test.
POINTS = [("p1", 0.0, 0.0, 7.0), ("p2", 2.0, 1.0, 7.0), ("p3", 10.0, 4.0, 7.0), ("p4", 12.0, 5.0, 7.0)]
COLS = ("x", "y", "c")


@pytest.fixture(scope="module")
def points(spark):
    return spark.createDataFrame(POINTS, "customer_id string, x double, y double, c double")


def test_population_scaling(points):
    s = fit_scaling(points, COLS)
    assert math.isclose(s.stds[0], 5.099020, rel_tol=1e-6)
    assert math.isclose(s.stds[1], 2.061553, rel_tol=1e-6)
    assert s.stds[2] == 0 and s.scales[2] == 1.0
    z = {r["customer_id"]: r for r in standardize(points, s).collect()}
    assert math.isclose(z["p1"]["z_x"], -1.176697, rel_tol=1e-6)
    assert math.isclose(z["p4"]["z_y"], 1.212678, rel_tol=1e-6)
    assert all(r["z_c"] == 0.0 for r in z.values())


def test_scaled_variance_and_correlation(points):
    s = fit_scaling(points, COLS)
    var = {r["feature"]: r["variance"] for r in scaled_variance(standardize(points, s), COLS).collect()}
    assert math.isclose(var["x"], 1.0) and math.isclose(var["y"], 1.0) and var["c"] == 0.0
    corr = {(r["feature_a"], r["feature_b"]): r["corr"]
            for r in feature_correlation(points, COLS).collect()}
    assert len(corr) == 9
    assert math.isclose(corr[("x", "y")], 0.998868, rel_tol=1e-6)
    assert corr[("x", "y")] == corr[("y", "x")]
    assert corr[("x", "x")] == 1.0
    assert corr[("x", "c")] is None and corr[("c", "c")] is None


def test_two_clusters_and_inertia(points):
    s = fit_scaling(points, COLS)
    z = standardize(points, s)
    cols = [z_name(c) for c in COLS]
    fits = fit_kmeans(z, cols, [1, 2], seed=42)
    assert math.isclose(fits[1].inertia, 8.0, rel_tol=1e-9)
    assert math.isclose(fits[2].inertia, 0.389140, rel_tol=1e-5)
    labels = {r["customer_id"]: r["cluster"] for r in assign(z, cols, fits[2]).collect()}
    assert labels["p1"] == labels["p2"] != labels["p3"] == labels["p4"]


def _blobs(n=600, seed=7):
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 6, size=(6, 4))
    pts = centres[rng.integers(0, 6, size=n)] + rng.normal(0, 1.5, size=(n, 4))
    pts[:5] = pts[5]  # repeated points
    return pts


@pytest.mark.parametrize("partitions, sample_rows", [(1, 2_000), (5, 40), (5, 3)])
def test_fits_are_stable_partitions(spark, monkeypatch, partitions, sample_rows):
    monkeypatch.setattr(kmeans, "SAMPLE_ROWS", sample_rows)
    pts = _blobs()
    rows = [(f"r{i}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, d double") \
        .repartition(partitions)
    cols = ["a", "b", "c", "d"]
    fits = fit_kmeans(df, cols, list(range(1, 9)), seed=42)
    for k, fit in fits.items():
        assert fit.iterations > 0, k
        assert sum(fit.sizes) == len(pts) and all(s > 0 for s in fit.sizes)
        labelled = assign(df, cols, fit).orderBy("customer_id").collect()
        lab = np.array([r["cluster"] for r in labelled])
        x = np.array([[r[c] for c in cols] for r in labelled])
        means = np.array([x[lab == c].mean(axis=0) for c in range(len(fit.centres))])
        assert np.allclose(means, np.array(fit.centres), rtol=1e-9, atol=1e-9)
        d = ((x[:, None, :] - means[None]) ** 2).sum(axis=2)
        own = d[np.arange(len(x)), lab]
        assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)
        assert math.isclose(fit.inertia, own.sum(), rel_tol=1e-9)
    assert math.isclose(fits[1].inertia, ((pts - pts.mean(0)) ** 2).sum(), rel_tol=1e-9)


def test_start_does_not_depend_on_partitioning(spark):
    pts = _blobs(300, seed=3)
    rows = [(f"r{i}", *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    one = fit_kmeans(df.repartition(1), cols, [4], seed=42)[4]
    many = fit_kmeans(df.repartition(7), cols, [4], seed=42)[4]
    assert one.sizes == many.sizes
    assert np.allclose(np.array(one.centres), np.array(many.centres), rtol=1e-9)


def test_fewer_distinct_points_than_k(spark):
    df = spark.createDataFrame([(f"r{i}", float(i % 2)) for i in range(10)], "customer_id string, a double")
    fit = fit_kmeans(df, ["a"], [5], seed=1)[5]
    assert len(fit.centres) == 2 and sorted(fit.sizes) == [5, 5] and fit.inertia == 0.0
    assert assign(df, ["a"], fit).select(F.countDistinct("cluster")).first()[0] == 2
