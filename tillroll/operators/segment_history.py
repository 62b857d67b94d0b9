"""How fixed segments change from one monthly summary to the next.

All snapshots are labelled with one model's scaling and centres, in a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import SegmentConfig
from tillroll.operators.features import Scaling, complete_rows, with_z, z_name
from tillroll.operators.kmeans import KMeansFit, assign


def label_snapshots(snapshots: DataFrame, scaling: Scaling, fit: KMeansFit, cfg: SegmentConfig) -> DataFrame:
    """Each snapshot's complete rows with the segment whose centre is nearest: as_of_date, customer_id, features, cluster."""
    rows = complete_rows(snapshots, cfg.features).select("as_of_date", "customer_id", *cfg.features)
    return assign(with_z(rows, scaling), [z_name(f) for f in cfg.features], fit).select(
        "as_of_date", "customer_id", "cluster", *cfg.features)


def segment_feature_drift(labelled: DataFrame, months: list, fit: KMeansFit, cfg: SegmentConfig) -> DataFrame:
    """Per snapshot, segment and feature: the mean of the segment's customers, its change since the last snapshot, and their number.

    A segment without customers in a snapshot keeps its rows, with a NULL centre.
    """
    spark = labelled.sparkSession
    grid = spark.createDataFrame([(m, c) for m in months for c in range(len(fit.centres))], "as_of_date date, cluster int")
    means = labelled.groupBy("as_of_date", "cluster").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(F.col(f).cast("double")).alias(f) for f in cfg.features])
    centres = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("centre")) for f in cfg.features]))
    before = F.lag("centre").over(Window.partitionBy("cluster", "feature").orderBy("as_of_date"))
    return (grid.join(means, ["as_of_date", "cluster"], "left")
            .select("as_of_date", "cluster", F.coalesce("customers", F.lit(0)).alias("customers"), centres)
            .select("as_of_date", "cluster", "feature", "centre", (F.col("centre") - before).alias("change"), "customers"))


def segment_migration(labelled: DataFrame) -> DataFrame:
    """Customers by segment in a snapshot and in the one a month earlier, from the second snapshot on.

    ``share`` is their part of the earlier segment. A customer without complete row a month earlier comes from NULL;
    one without a complete row a month later is in the earlier segment's total alone.
    """
    rows = labelled.select("customer_id", "as_of_date", "cluster")
    # Each row also counts for the following month, where it meets the customer's next row.
    first, last = labelled.agg(F.min("as_of_date"), F.max("as_of_date")).first()
    now = rows.select("customer_id", "as_of_date", F.col("cluster").alias("to_cluster"), F.lit(None).cast("int").alias("from_cluster"))
    earlier = rows.select("customer_id", F.add_months("as_of_date", 1).alias("as_of_date"),
                          F.lit(None).cast("int").alias("to_cluster"), F.col("cluster").alias("from_cluster"))
    moves = (now.unionByName(earlier).where((F.col("as_of_date") > F.lit(first)) & (F.col("as_of_date") <= F.lit(last)))
             .groupBy("customer_id", "as_of_date").agg(F.max("from_cluster").alias("from_cluster"), F.max("to_cluster").alias("to_cluster"))
             .groupBy("as_of_date", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("customers")))
    whole = F.sum("customers").over(Window.partitionBy("as_of_date", "from_cluster"))
    share = F.when(F.col("from_cluster").isNotNull(), F.col("customers") / whole)
    return moves.withColumn("share", share).where(F.col("to_cluster").isNotNull())
