"""Items that are often on the same receipt, and how much more often than chance.

An item below the support limit cannot be in a frequent pair, so such items go
before any pair is formed. What is left of a receipt is dealt into chunks of
about ``CHUNK_ITEMS`` items by item hash. Nearly all receipts are one chunk,
whose pairs are formed in place. For a longer one, every two of its chunks meet
under a key of their own, so its pairs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.summary_sql import NET_SALES_LINES_SQL
from tillroll.sources.storage import TableStore

CHUNK_ITEMS = 200
RECEIPT = ("trx_key", "date_id")


def _pairs(rows: DataFrame, left: str, right: str) -> DataFrame:
    """Each pair of an item of ``left`` and a larger one of ``right``, two arrays of the same row."""
    return (rows.select(F.explode(left).alias("item_a"), F.col(right).alias("others"))
            .select("item_a", F.explode(F.filter("others", lambda x: x > F.col("item_a"))).alias("item_b")))


def items_bought_together(lines: DataFrame, store: TableStore, least_receipts: int = 10) -> DataFrame:
    """Pairs of items that share at least ``least_receipts`` receipts, with their lift.

    ``lift`` compares the receipts with both items to the number expected if items
    were bought independently. ``store`` keeps the distinct receipt items, which
    are read for the counts and again for the pairs.
    """
    bought = store.write(lines.where(F.col("item_id").isNotNull()).select(*RECEIPT, "item_id").distinct(), "receipt_items")
    counts = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("receipts")).where(F.col("receipts") >= least_receipts)
    size = F.count(F.lit(1)).over(Window.partitionBy(*RECEIPT))
    chunks = (bought.join(counts.select("item_id"), "item_id")
              .withColumn("chunks", F.ceil(size / CHUNK_ITEMS).cast("int"))
              .withColumn("chunk", F.pmod(F.xxhash64("item_id"), F.col("chunks")).cast("int"))
              .groupBy(*RECEIPT, "chunks", "chunk").agg(F.collect_list("item_id").alias("items")))
    last = F.col("chunks") - 1
    long_receipts = chunks.where("chunks > 1")
    lower = long_receipts.where(F.col("chunk") < last).select(
        *RECEIPT, F.col("chunk").alias("low"), F.explode(F.sequence(F.col("chunk") + 1, last)).alias("high"), F.col("items").alias("low_items"))
    upper = long_receipts.where("chunk > 0").select(
        *RECEIPT, F.explode(F.sequence(F.lit(0), F.col("chunk") - 1)).alias("low"), F.col("chunk").alias("high"), F.col("items").alias("high_items"))
    meeting = lower.join(upper, [*RECEIPT, "low", "high"])
    pairs = (_pairs(chunks, "items", "items").unionByName(_pairs(meeting, "low_items", "high_items"))
             .unionByName(_pairs(meeting, "high_items", "low_items"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("receipts_both"))
             .where(F.col("receipts_both") >= least_receipts))
    receipts = bought.select(*RECEIPT).distinct().count()
    of_a = counts.select(F.col("item_id").alias("item_a"), F.col("receipts").alias("receipts_a"))
    of_b = counts.select(F.col("item_id").alias("item_b"), F.col("receipts").alias("receipts_b"))
    lift = F.col("receipts_both") * F.lit(float(receipts)) / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.join(of_a, "item_a").join(of_b, "item_b").select(
        "item_a", "item_b", "receipts_both", "receipts_a", "receipts_b", lift.alias("lift"))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT trx_key, date_id, item_id FROM ({NET_SALES_LINES_SQL}) l),
     c AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
     p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS receipts_both
           FROM b x JOIN b y ON x.trx_key = y.trx_key AND x.date_id = y.date_id AND x.item_id < y.item_id
           GROUP BY ALL HAVING count(*) >= 10)
SELECT item_a, item_b, receipts_both, a.n AS receipts_a, c2.n AS receipts_b,
       receipts_both * CAST((SELECT count(DISTINCT (trx_key, date_id)) FROM b) AS DOUBLE) / (CAST(a.n AS DOUBLE) * c2.n) AS lift
FROM p JOIN c a ON a.item_id = item_a JOIN c c2 ON c2.item_id = item_b"""
