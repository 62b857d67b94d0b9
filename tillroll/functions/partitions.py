"""How many partitions a shuffle needs so that its tasks stay small however large a table grows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts or groups: a few hundred megabytes with the hash tables of wide rows.
TASK_ROWS = 500_000


def enough_parts(df: DataFrame, rows: int) -> tuple[int, ...]:
    """The number of partitions to name in ``df.repartition``; none for few ``rows``, where one or two for each core will do.

    Left alone, Spark merges partitions up to a size in bytes as shuffled, which says
    little about the memory that sorting or grouping their rows takes.
    """
    parts = ceil(rows / TASK_ROWS)
    return (parts,) if parts > 2 * df.sparkSession.sparkContext.defaultParallelism else ()


def whole_group_parts(df: DataFrame, *keys: str) -> tuple[int, ...]:
    """Like ``enough_parts``, for dealing ``df`` by ``keys`` so that all rows of a group meet in one task.

    None, too, if a very large group would fill a partition to twice its size. Spark can
    split it in a join, but only where the number of partitions is left to it.
    """
    parts = enough_parts(df, df.count())
    if parts:
        dealt = df.groupBy(F.pmod(F.hash(*keys), F.lit(*parts)).alias("part")).count()
        if dealt.agg(F.max("count")).first()[0] > 2 * TASK_ROWS:
            return ()
    return parts
