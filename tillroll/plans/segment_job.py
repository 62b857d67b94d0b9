"""The segmentation job: summary -> complete rows -> z-scores -> k-means -> segments.

Scaling statistics come from one aggregate, the fit runs on cached z-scores,
and labelling is a projection of the summary rows with the fitted centres as
literals, so the 32 summary columns never travel through a join.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import SegmentConfig
from tillroll.operators.features import (Scaling, cleaning_audit, complete_rows, feature_matrix,
                                         fit_scaling, standardize, with_z, z_name)
from tillroll.operators.kmeans import KMeansFit, assign, fit_kmeans
from tillroll.sources.csv_files import write_csv, write_segments_csv
from tillroll.sources.schemas import SUMMARY_COLUMNS
from tillroll.sources.storage import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation; ``segments`` is the stored labelled table."""

    scaling: Scaling
    fit: KMeansFit
    segments: DataFrame


def z_columns(cfg: SegmentConfig) -> list[str]:
    return [z_name(f) for f in cfg.features]


def fit_segments(summary: DataFrame, cfg: SegmentConfig) -> tuple[Scaling, KMeansFit]:
    """Scale the complete rows and fit k-means with ``cfg.k`` clusters."""
    matrix = feature_matrix(summary, cfg.features)
    scaling = fit_scaling(matrix, cfg.features)
    z = standardize(matrix, scaling)
    fit = fit_kmeans(z, z_columns(cfg), [cfg.k], seed=cfg.seed)[cfg.k]
    return scaling, fit


def label_rows(rows: DataFrame, scaling: Scaling, fit: KMeansFit, cfg: SegmentConfig) -> DataFrame:
    """Complete rows of ``rows`` with their nearest-centre cluster, summary columns first."""
    labelled = assign(with_z(complete_rows(rows, cfg.features), scaling), z_columns(cfg), fit)
    return labelled.select(*SUMMARY_COLUMNS, "cluster")


def run_segmentation(summary: DataFrame, cfg: SegmentConfig, store: TableStore,
                     name: str = "customer_segments") -> Segmentation:
    """Fit on ``summary`` and store every complete row with its cluster."""
    scaling, fit = fit_segments(summary, cfg)
    segments = store.write(label_rows(summary, scaling, fit, cfg), name)
    return Segmentation(scaling, fit, segments)


def elbow_curve(spark: SparkSession, summary: DataFrame, cfg: SegmentConfig) -> DataFrame:
    """Within-cluster sum of squares for every k of the sweep, fitted together."""
    matrix = feature_matrix(summary, cfg.features)
    scaling = fit_scaling(matrix, cfg.features)
    z = standardize(matrix, scaling)
    fits = fit_kmeans(z, z_columns(cfg), list(cfg.sweep), seed=cfg.seed)
    return spark.createDataFrame([(k, fits[k].inertia) for k in cfg.sweep], "k int, inertia double")


def mllib_segments(summary: DataFrame, cfg: SegmentConfig) -> DataFrame:
    """Segments from MLlib's k-means|| with its defaults, k and seed from ``cfg``."""
    matrix = feature_matrix(summary, cfg.features)
    scaling = fit_scaling(matrix, cfg.features)
    rows = with_z(complete_rows(summary, cfg.features), scaling)
    vectors = VectorAssembler(inputCols=z_columns(cfg), outputCol="z").transform(rows)
    model = KMeans(k=cfg.k, seed=cfg.seed, featuresCol="z", predictionCol="cluster").fit(vectors)
    return (model.transform(vectors)
            .select(*SUMMARY_COLUMNS, F.col("cluster").cast("int").alias("cluster")))


def score_snapshot(later: DataFrame, earlier_complete: DataFrame, scaling: Scaling,
                   fit: KMeansFit, cfg: SegmentConfig) -> DataFrame:
    """Label a later summary with a model fitted on an earlier one, marking returning customers."""
    labelled = label_rows(later, scaling, fit, cfg)
    known = earlier_complete.select("customer_id").withColumn("returning", F.lit(True))
    return (labelled.join(known, "customer_id", "left")
            .withColumn("returning", F.coalesce(F.col("returning"), F.lit(False)))
            .select(*SUMMARY_COLUMNS, "cluster", "returning"))


def segment_csv_export(summary_rows: DataFrame, cfg: SegmentConfig, parent: str,
                       started: datetime) -> str:
    """Clean, cluster and write kept rows with their cluster to a new timestamped CSV folder.

    The row counts after each cleaning step are logged and written beside
    the segments, as ``<folder>_cleaning_audit``.  Returns the segments folder.
    """
    audit = cleaning_audit(summary_rows, cfg.features)
    counts = audit.first()
    log.info("summary rows %d; after removing blank ids %d; complete %d; "
             "removed for a missing feature %d", counts["summary_rows"],
             counts["identified_rows"], counts["complete_rows"], counts["removed_rows"])
    scaling, fit = fit_segments(summary_rows, cfg)
    path = write_segments_csv(label_rows(summary_rows, scaling, fit, cfg), parent, started)
    write_csv(audit.coalesce(1), f"{path}_cleaning_audit")
    return path
