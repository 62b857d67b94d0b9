"""Reports over labelled customers: sizes, profiles, centres, ranges, mixes, scatter.

Every report is one aggregate over the segments table (complete identified
customers with their cluster), so each scans the segments once and returns a
handful of rows per cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import FEATURES
from tillroll.operators.features import Scaling, with_z, z_name
from tillroll.sources.schemas import MONEY


def segment_members(segments: DataFrame, cluster: int = 0) -> DataFrame:
    """All customers of one segment, with their summary columns."""
    return segments.where(F.col("cluster") == F.lit(cluster))


def segment_sizes(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))


def segment_profiles(segments: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Size, mean of each feature in original units, and total spend per segment."""
    return segments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(f).cast("double")).alias(f"avg_{f}") for f in features],
        F.sum("total_spend").cast(MONEY).alias("total_spend_sum"))


def segment_centroids(segments: DataFrame, scaling: Scaling) -> DataFrame:
    """Each segment's centre, its members' mean z-vector, mapped back to original units."""
    z = with_z(segments, scaling)
    means = z.groupBy("cluster").agg(*[F.avg(z_name(f)).alias(z_name(f))
                                       for f in scaling.features])
    return means.select("cluster", *[scaling.unscale(f, F.col(z_name(f))).alias(f)
                                     for f in scaling.features])


def feature_ranges(centroids: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Largest minus smallest centre value of each feature."""
    agg = centroids.agg(*[(F.max(f) - F.min(f)).alias(f) for f in features])
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f).alias("centroid_range"))
            for f in features]
    return agg.select(F.inline(F.array(*rows)))


def segment_scatter(segments: DataFrame, x: str = "days_since_last_visit",
                    y: str = "tenure_days", width: int = 30) -> DataFrame:
    """Binned scatter data of two features coloured by segment."""
    return (segments
            .groupBy(F.floor(F.col(x) / F.lit(width)).cast("long").alias("x_bin"),
                     F.floor(F.col(y) / F.lit(width)).cast("long").alias("y_bin"),
                     "cluster")
            .agg(F.count(F.lit(1)).alias("customers")))


def segment_store_mix(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster", "main_store").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast(MONEY).alias("total_spend"))


def segment_type_mix(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster", "customer_type").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").cast(MONEY).alias("total_spend"))


def for_display(report: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column of a report for printing; the stored figures stay exact."""
    return report.select(*[F.round(c, digits).alias(c) if t == "double" else F.col(c)
                           for c, t in report.dtypes])
