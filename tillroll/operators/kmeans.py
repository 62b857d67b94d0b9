"""Euclidean k-means as Spark jobs over cached z-scores.

Each Lloyd iteration is one job: every task labels its rows with the nearest
centre (NumPy over Arrow batches, lowest label on ties) and emits one partial
row per (model, label) with the count, coordinate sums, squared distances
and its farthest member; Spark adds the partial
rows up per (model, label).  Several k values advance in the same job, so an
elbow sweep costs one pass per iteration rather than one per k, and only
k x d centres reach the Spark driver.

Start: a fit of the ``SAMPLE_ROWS`` rows with the smallest id hashes, in memory, from
a k-means++ start (Arthur and Vassilvitskii, 2007) with deterministic uniforms
mixed from the same hashes. The same data and seed give the same start on any
partitioning, and only the passes that the other rows still call for run over
the whole table.

Stop: a model stops, however long it takes, when its centres no longer move but
for rounding. They are then the means of their members and every row is
nearest to its own centre, a stable partition. An emptied cluster moves to
the row farthest from its centre.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import math

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import kmeans_kernels
from tillroll.operators.kmeans_kernels import fit_sample, lloyd_kernel

# Tasks receive the kernels by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(kmeans_kernels)

# Rows per task of the cached z-scores when the input arrives in few partitions.
ROWS_PER_TASK = 20_000

# Rows that the start is fitted on.
SAMPLE_ROWS = 5_000

# Centres that move less than this in z-space leave every row nearest to its own, within rounding.
STABLE_SHIFT = 1e-9

Centres = tuple[tuple[float, ...], ...]


@dataclass(frozen=True)
class KMeansFit:
    """A fitted model: centres in z-space, with its training summary."""

    k: int
    centres: Centres
    sizes: tuple[int, ...]
    inertia: float
    iterations: int


# --- column expressions, for labelling rows inside Spark ---------------------

def squared_distance(cols: list[str], centre: tuple[float, ...]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
             for c, v in zip(cols, centre)]
    return reduce(add, terms)


def nearest(cols: list[str], centres: Centres) -> Column:
    """Struct (d, c): squared distance to and index of the nearest centre, lowest index on ties."""
    return F.array_min(F.array(*[
        F.struct(squared_distance(cols, ctr).alias("d"), F.lit(i).alias("c"))
        for i, ctr in enumerate(centres)]))


def assign(rows: DataFrame, cols: list[str], fit: KMeansFit, name: str = "cluster") -> DataFrame:
    """Label each row with its nearest centre."""
    return rows.withColumn(name, nearest(cols, fit.centres)["c"].cast("int"))


# --- driver loop ----------------------------------------------------------------

def _cached(data: DataFrame) -> DataFrame:
    """Cache the z-scores, spread over enough tasks for their size."""
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    rows = data.count()
    parts = data.rdd.getNumPartitions()
    target = min(data.sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))
    if target > parts:
        spread = data.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
        spread.count()
        data.unpersist()
        data = spread
    return data


def _start(z: DataFrame, cols: list[str], ks: list[int], seed: int) -> dict[int, Centres]:
    """Centres of a bounded sample for each k; none for an empty table."""
    sample = np.array(z.orderBy("row_hash", *cols).limit(SAMPLE_ROWS).select(
        *cols, F.shiftrightunsigned("row_hash", 1)).collect()).reshape(-1, len(cols) + 1)
    if not len(sample):
        return {}
    rows, hashes = np.ascontiguousarray(sample[:, :-1]), sample[:, -1].astype(np.uint64)
    fits = {k: fit_sample(rows, hashes, k, seed).tolist() for k in ks}
    # Clusters that the sample lacks start empty and move to rows far from the others.
    return {k: tuple(map(tuple, fit + fit[:1] * (k - len(fit)))) for k, fit in fits.items()}


def fit_kmeans(z: DataFrame, cols: list[str], ks: list[int], seed: int = 42,
               id_col: str = "customer_id") -> dict[int, KMeansFit]:
    """Fit one k-means model per k on the z columns ``cols`` of ``z``."""
    data = z.select(*[F.col(c).cast("double").alias(c) for c in cols],
                    F.xxhash64(F.col(id_col)).alias("row_hash"))
    data = _cached(data)
    d = len(cols)
    sums = ", ".join(f"s_{j} double" for j in range(d))
    schema = (f"k int, label int, n long, sse double, far_d double, "
              f"far array<double>, {sums}")
    try:
        current = _start(data, cols, ks, seed)
        fits: dict[int, KMeansFit] = {}
        iteration = 0
        while current:
            iteration += 1
            kernel = lloyd_kernel(cols, dict(current))
            partial = data.mapInPandas(kernel, schema)
            rows = (partial.groupBy("k", "label")
                    .agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"),
                         F.max("far_d").alias("far_d"),
                         F.max_by("far", "far_d").alias("far"),
                         *[F.sum(f"s_{j}").alias(f"s_{j}") for j in range(d)])
                    .collect())
            by_model: dict[int, dict[int, object]] = {}
            for r in rows:
                by_model.setdefault(r["k"], {})[r["label"]] = r
            for k in list(current):
                stats = by_model.get(k, {})
                sizes = tuple(stats[c]["n"] if c in stats else 0 for c in range(len(current[k])))
                spare = iter([tuple(float(x) for x in r["far"])
                              for r in sorted(stats.values(), key=lambda r: -r["far_d"]) if r["far_d"] > 0])
                means = []
                for c in range(len(current[k])):
                    if c in stats:
                        r = stats[c]
                        means.append(tuple(float(r[f"s_{j}"]) / r["n"] for j in range(d)))
                    else:  # with fewer distinct rows than clusters, the cluster goes
                        means += [far] if (far := next(spare, None)) else []
                inertia = float(sum(r["sse"] for r in stats.values()))
                shift = max(abs(a - b) for new, old in zip(means, current[k]) for a, b in zip(new, old))
                if len(means) == len(current[k]) and shift <= STABLE_SHIFT:
                    fits[k] = KMeansFit(k, tuple(means), sizes, inertia, iteration)
                    del current[k]
                else:
                    current[k] = tuple(means)
        for k in ks:
            if k not in fits:
                fits[k] = KMeansFit(k, (), (), 0.0, 0)
        return fits
    finally:
        data.unpersist()
