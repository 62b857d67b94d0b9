"""Clustering features: complete rows, scaling statistics, z-scores, correlations.

Complete rows are identified customers whose nine features are all present
(not NULL, not NaN); single-visit customers have no mean gap and are left
out.  Scaling uses the population mean and deviation, with scale 1 for a
constant feature so its z-scores are all 0.  Statistics come from one
aggregate; only nine means and deviations reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import FEATURES
from tillroll.functions.text import is_identified


def _present(c: str) -> Column:
    col = F.col(c).cast("double")
    return col.isNotNull() & ~F.isnan(col)


def complete_rows(summary: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Summary rows that can be clustered: identified, with every feature present."""
    cond = is_identified("customer_id")
    for f in features:
        cond = cond & _present(f)
    return summary.where(cond)


def feature_matrix(summary: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """customer_id and the features as doubles, in order, for every complete row."""
    return complete_rows(summary, features).select(
        "customer_id", *[F.col(f).cast("double").alias(f) for f in features])


def cleaning_audit(summary: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Rows before and after removing blank ids and rows missing a feature."""
    complete = is_identified("customer_id")
    for f in features:
        complete = complete & _present(f)
    return (summary
            .agg(F.count(F.lit(1)).alias("summary_rows"),
                 F.count_if(is_identified("customer_id")).alias("identified_rows"),
                 F.count_if(complete).alias("complete_rows"))
            .withColumn("removed_rows", F.col("identified_rows") - F.col("complete_rows")))


@dataclass(frozen=True)
class Scaling:
    """Population mean, deviation and scale of each feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    rows: int

    @property
    def scales(self) -> tuple[float, ...]:
        return tuple(s if s != 0 else 1.0 for s in self.stds)

    def z(self, feature: str, value: Column | None = None) -> Column:
        """z-score of a feature column; 0 for a constant feature."""
        i = self.features.index(feature)
        if self.stds[i] == 0:
            return F.lit(0.0)
        v = F.col(feature).cast("double") if value is None else value
        return (v - F.lit(self.means[i])) / F.lit(self.scales[i])

    def unscale(self, feature: str, z: Column) -> Column:
        i = self.features.index(feature)
        return z * F.lit(self.scales[i]) + F.lit(self.means[i])


def spread(feature: str) -> Column:
    """Population deviation of a feature, exactly 0 if all its values are equal."""
    return F.when(F.min(feature) == F.max(feature), F.lit(0.0)).otherwise(F.stddev_pop(feature))


def scaling_aggregates(matrix: DataFrame, features: tuple[str, ...]) -> DataFrame:
    return matrix.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"mean_{i}") for i, f in enumerate(features)],
        *[spread(f).alias(f"std_{i}") for i, f in enumerate(features)])


def fit_scaling(matrix: DataFrame, features: tuple[str, ...] = FEATURES) -> Scaling:
    """Compute the scaling statistics in one aggregate."""
    row = scaling_aggregates(matrix, features).first()
    n = row["n"]
    means = tuple(float(row[f"mean_{i}"]) if n else 0.0 for i in range(len(features)))
    stds = tuple(float(row[f"std_{i}"]) if n else 0.0 for i in range(len(features)))
    return Scaling(tuple(features), means, stds, n)


def scaling_stats(matrix: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per feature: feature, position, mean, std, scale."""
    agg = scaling_aggregates(matrix, features)
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"),
                     F.col(f"mean_{i}").alias("mean"), F.col(f"std_{i}").alias("std"),
                     F.when(F.col(f"std_{i}") == 0, F.lit(1.0))
                      .otherwise(F.col(f"std_{i}")).alias("scale"))
            for i, f in enumerate(features)]
    return agg.select(F.inline(F.array(*rows)))


def z_name(feature: str) -> str:
    return f"z_{feature}"


def standardize(matrix: DataFrame, scaling: Scaling, keep: tuple[str, ...] = ("customer_id",)) -> DataFrame:
    """Z-scores of every feature, keeping the given columns."""
    return matrix.select(*keep, *[scaling.z(f).alias(z_name(f)) for f in scaling.features])


def with_z(rows: DataFrame, scaling: Scaling) -> DataFrame:
    """Add z columns to rows that carry the features."""
    return rows.select("*", *[scaling.z(f).alias(z_name(f)) for f in scaling.features])


def scaled_variance(z: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Population variance of each z column, largest first."""
    agg = z.agg(*[F.var_pop(z_name(f)).alias(f"v_{i}") for i, f in enumerate(features)])
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"v_{i}").alias("variance"))
            for i, f in enumerate(features)]
    return (agg.select(F.inline(F.array(*rows)))
            .orderBy(F.desc(F.round("variance", 9)), F.asc("feature")))


def feature_correlation(matrix: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Pearson correlation of every ordered pair of features, 81 rows for nine features.

    corr = covar_pop / (std_a * std_b); NULL when either feature is constant;
    the diagonal is 1 for non-constant features; values are clamped to [-1, 1]
    against rounding.  Each unordered pair is computed once, so the matrix is
    exactly symmetric.
    """
    idx = {f: i for i, f in enumerate(features)}
    pair_aggs = [F.covar_pop(a, b).alias(f"cov_{idx[a]}_{idx[b]}")
                 for a, b in combinations(features, 2)]
    agg = matrix.agg(*[spread(f).alias(f"std_{i}") for i, f in enumerate(features)],
                     *pair_aggs)

    def corr(a: str, b: str) -> Column:
        i, j = sorted((idx[a], idx[b]))
        si, sj = F.col(f"std_{i}"), F.col(f"std_{j}")
        if i == j:
            return F.when(si > 0, F.lit(1.0))
        raw = F.col(f"cov_{i}_{j}") / (si * sj)
        return F.when((si > 0) & (sj > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))

    rows = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                     corr(a, b).alias("corr"))
            for a in features for b in features]
    return agg.select(F.inline(F.array(*rows)))
