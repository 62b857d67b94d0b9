"""Sampling documents so that their tokens meet target shares of several kinds at once.

Iterative proportional fitting rakes the token weights of cells (one per
combination of source, language and topic) to each set of target shares in turn
until all hold together. A document is then kept with its cell's probability,
decided by a hash of its id. All of it is DataFrame expressions: only cells are
grouped, documents meet their cell's probability in a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

NO_VALUE = "(none)"


def tempered_shares(cells: DataFrame, kind: str, power: float) -> DataFrame:
    """Target shares proportional to a power of the present token counts; below 1 it favours small values."""
    return cells.groupBy(F.col(kind).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, tolerance: float = 1e-3,
         most_rounds: int = 60) -> DataFrame:
    """Add ``weight``, the tokens to keep of each cell.

    ``cells`` has a column per kind and ``tokens``; ``targets`` gives ``value`` and
    ``share`` per kind. Shares are taken relative to the values that occur; a
    value without a target keeps nothing. ``budget`` is the part of all tokens to
    keep. No cell keeps more than it has, so targets beyond what the cells can
    give are met as far as possible: fitting stops once no weight changes by more
    than ``tolerance`` or, where targets contradict each other, after
    ``most_rounds``.
    """
    total = (cells.agg(F.sum("tokens")).first()[0] or 0) * budget
    wanted = {}
    for kind, shares in targets.items():
        present = shares.join(cells.select(F.col(kind).alias("value")).distinct(), "value")
        whole = present.agg(F.sum("share")).first()[0] or 1.0
        wanted[kind] = stored(present.select(F.col("value").alias(kind), (F.col("share") / whole * total).alias("wanted")), "targets")
    state = stored(cells.withColumn("weight", F.col("tokens") * F.lit(budget)), "cells")
    for _ in range(most_rounds):
        fitted = state.withColumnRenamed("weight", "before").withColumn("weight", F.col("before"))
        for kind, shares in wanted.items():
            factor = (fitted.groupBy(kind).agg(F.sum("weight").alias("now")).join(shares, kind, "left")
                      .select(kind, F.coalesce(F.when(F.col("now") > 0, F.col("wanted") / F.col("now")), F.lit(0.0)).alias("factor")))
            fitted = (fitted.join(factor, kind)
                      .withColumn("weight", F.least(F.col("weight") * F.col("factor"), F.col("tokens").cast("double"))).drop("factor"))
        fitted = stored(fitted, "cells")
        change = fitted.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0] or 0.0
        state = fitted.drop("before")
        if change <= tolerance:
            break
    return state


def mix_documents(docs: DataFrame, kinds: dict[str, Column], tokens: Column, budget: float = 0.5,
                  power: float = 0.8, targets: dict[str, DataFrame] | None = None, seed: int = 42) -> DataFrame:
    """Every document with the probability that calibrates the mixture, and whether it is sampled.

    ``kinds`` names the columns to balance (such as source, language, topic) and
    ``tokens`` measures a document, at least 1. Kinds without ``targets`` aim at
    tempered shares of what is there. Returns ``doc`` (the input row as a
    struct, so no column name can clash), each kind, ``tokens``, ``probability`` and
    ``sampled``. NULL kinds form a value of their own. The draw depends on
    ``doc_id`` and ``seed`` alone, so copies of a row share their fate.
    """
    marked = docs.select(F.struct("*").alias("doc"), *[F.coalesce(c.cast("string"), F.lit(NO_VALUE)).alias(k) for k, c in kinds.items()],
                         F.greatest(tokens.cast("long"), F.lit(1)).alias("tokens"))
    cells = stored(marked.groupBy(*kinds).agg(F.sum("tokens").alias("tokens")), "cells")
    goals = {k: (targets or {}).get(k) or tempered_shares(cells, k, power) for k in kinds}
    chances = rake(cells, goals, budget).select(*kinds, (F.col("weight") / F.col("tokens")).alias("probability"))
    draw = F.shiftrightunsigned(F.xxhash64("doc.doc_id", F.lit(seed)), 11) * F.lit(2.0 ** -53)
    return marked.join(chances, list(kinds)).select("doc", *kinds, "tokens", "probability",
                                                    (draw < F.col("probability")).alias("sampled"))


def text_form(text: Column) -> Column:
    """A coarse topic by form: cells of a table, markup or symbols, single lines or running prose."""
    return (F.when(F.contains(text, F.lit(" | ")), "table").when(text.rlike(r"[#$%*{}<>]{3}"), "markup")
            .when(~F.contains(text, F.lit("\n")), "line").otherwise("prose"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)) + 1
