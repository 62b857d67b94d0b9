"""NumPy kernels of the k-means passes, run inside Spark tasks on Arrow batches.

The module imports nothing from the package, and it is shipped to tasks by
value, so executors only need NumPy and pandas, not an installed copy of the
package.  Each kernel folds the batches of one task into at most one partial
row per (model, cluster) or per model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def uniforms(h: np.ndarray, seed: int, k: int, step: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from 64-bit row hashes (SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = h.astype(np.uint64) ^ (np.uint64(seed) * _GOLDEN)
        x = x ^ (np.uint64(k * 1_000_003 + step) * _MIX1)
        x ^= x >> np.uint64(30)
        x *= _MIX1
        x ^= x >> np.uint64(27)
        x *= _MIX2
        x ^= x >> np.uint64(31)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(2 ** 53)


def distances(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every row to every centre."""
    out = np.empty((len(z), len(centres)))
    for c, centre in enumerate(centres):
        diff = z - centre
        out[:, c] = np.einsum("ij,ij->i", diff, diff)
    return out


def fit_sample(z, h, k, seed):
    """At most ``k`` centres of the rows ``z``: a k-means++ start, then Lloyd steps until no row changes cluster.

    ``h`` are the rows' hashes. Each start centre is drawn with probability in
    proportion to the squared distance to those before it (the smallest
    -ln(u) / distance wins); fewer distinct rows than ``k`` give fewer centres.
    """
    centres = z[[np.argmin(uniforms(h, seed, k, 0))]]
    for step in range(1, k):
        nearest = distances(z, centres).min(axis=1)
        if not nearest.any():
            break
        race = np.where(nearest > 0, -np.log(uniforms(h, seed, k, step)) / np.where(nearest > 0, nearest, 1.0), np.inf)
        centres = np.vstack([centres, z[np.argmin(race)]])
    label = None
    while True:
        before, label = label, distances(z, centres).argmin(axis=1)
        if before is not None and (label == before).all():
            return centres
        for c in np.unique(label):
            centres[c] = z[label == c].mean(axis=0)


def lloyd_kernel(cols, models):
    """Partial sums of one assignment pass for several models.

    ``models`` maps k to its centres; rows are labelled with the nearest one
    (lowest label on ties).
    """
    d = len(cols)

    def run(batches):
        acc = {}
        for pdf in batches:
            if pdf.empty:
                continue
            z = pdf[cols].to_numpy(dtype=np.float64)
            for k, centres in models.items():
                dist = distances(z, np.asarray(centres))
                label = dist.argmin(axis=1)
                own = dist[np.arange(len(z)), label]
                for c in np.unique(label):
                    m = label == c
                    far = int(np.argmax(np.where(m, own, -1.0)))
                    part = [int(m.sum()), z[m].sum(axis=0), float(own[m].sum()),
                            float(own[far]), z[far].copy()]
                    key = (k, int(c))
                    if key not in acc:
                        acc[key] = part
                        continue
                    a = acc[key]
                    a[0] += part[0]
                    a[1] = a[1] + part[1]
                    a[2] += part[2]
                    if part[3] > a[3]:
                        a[3], a[4] = part[3], part[4]
        if acc:
            frame = pd.DataFrame({
                "k": [k for k, _ in acc], "label": [c for _, c in acc],
                "n": [a[0] for a in acc.values()], "sse": [a[2] for a in acc.values()],
                "far_d": [a[3] for a in acc.values()], "far": [a[4].tolist() for a in acc.values()]})
            for j in range(d):
                frame[f"s_{j}"] = [float(a[1][j]) for a in acc.values()]
            yield frame
    return run
