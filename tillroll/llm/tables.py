"""Small helpers shared by the operators: stored steps and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the cluster's shared folder."""
    return f"{shared_folder(spark)}/tillroll-llm/{uuid.uuid4().hex}/{name}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back, which cuts its lineage.

    Work before this point is not repeated when an executor is lost later.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph reaches.

    ``edges`` has the long columns ``a`` and ``b``. The result has one row per
    node that has an edge: ``node`` and ``component``. Alternates the two star
    contractions (each node's larger neighbours, then its smaller ones, are
    linked to its smallest neighbour) until nothing changes. Neighbours are
    never gathered into lists, so a node with very many links is as cheap as
    many nodes with few.
    """
    def linked_to_least(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        kept = pairs.where("b > a") if larger_only else pairs
        out = kept.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger_only:
            out = out.unionByName(least.select("a", F.col("m").alias("b")))
        return out.where("a <> b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    swapped = [F.col("b").alias("a"), F.col("a").alias("b")]
    links = stored(edges.where("a <> b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(links)
    while True:
        large = linked_to_least(links.unionByName(links.select(*swapped)), larger_only=True)
        small = linked_to_least(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                                larger_only=False)
        links = stored(small, "links")
        after = state(links)
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
