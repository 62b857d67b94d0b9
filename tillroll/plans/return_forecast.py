"""Forecast of which customers buy again in the next 30 days.

The same measures are taken as of several past months, whose outcome is known,
and as of the forecast date. A logistic regression learns from the former, all in
one table built in one pass over the customers' purchase days. Nothing on or after
the forecast date is read.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import shift_months
from tillroll.functions.text import is_identified
from tillroll.sources.storage import TableStore

HORIZON_DAYS = 30
LOOK_BACK_DAYS = (30, 60, 90, 180)


def measures() -> dict[str, Column]:
    """What the forecast knows of a customer; each look-back lies within the history of every training month."""
    recency = F.least(F.datediff("as_of", "last_day"), F.lit(max(LOOK_BACK_DAYS)))
    known = F.least(F.datediff("as_of", "first_day"), F.lit(max(LOOK_BACK_DAYS)))
    return {
        "recency": F.log1p(recency), "recency_squared": F.log1p(recency) * F.log1p(recency), "known": F.log1p(known),
        **{f"days_{n}": F.log1p(f"days_{n}") for n in LOOK_BACK_DAYS},
        # How overdue the customer is, by their own mean gap in the longest look-back.
        "overdue": F.log1p(recency * F.col(f"days_{max(LOOK_BACK_DAYS)}") / F.greatest(known, F.lit(1))),
    }


def purchase_examples(lines: DataFrame, as_of: date, months: int) -> DataFrame:
    """One row per customer and month start with an earlier purchase: measures, and whether they bought within the horizon."""
    starts = [shift_months(as_of, -m) for m in range(months + 1)]
    days = lines.where(is_identified() & (F.col("sale_date") < F.lit(as_of))).select("customer_id", "sale_date").distinct()
    reached = F.filter(F.array(*map(F.lit, starts)), lambda m: F.col("sale_date") < F.date_add(m, HORIZON_DAYS))
    before = F.col("sale_date") < F.col("as_of")
    since = F.datediff("as_of", "sale_date")
    rows = (days.select("customer_id", "sale_date", F.explode(reached).alias("as_of"))
            .groupBy("customer_id", "as_of")
            .agg(F.min(F.when(before, F.col("sale_date"))).alias("first_day"), F.max(F.when(before, F.col("sale_date"))).alias("last_day"),
                 *[F.count_if(before & (since <= n)).alias(f"days_{n}") for n in LOOK_BACK_DAYS],
                 F.max((~before).cast("double")).alias("label"))
            .where(F.col("last_day").isNotNull()))
    return rows.select("customer_id", "as_of", "label", *[c.cast("double").alias(f"x_{name}") for name, c in measures().items()])


def customer_return_forecast(lines: DataFrame, store: TableStore, as_of: date, months: int = 6) -> DataFrame:
    """Each identified customer's probability of buying within 30 days from ``as_of``.

    Learns from the ``months`` month starts before ``as_of`` whose outcome ends before it. Without
    any such example, every customer gets one half.
    """
    examples = store.write(purchase_examples(lines, as_of, months), "purchase_examples")
    asked = examples.where(F.col("as_of") == F.lit(as_of))
    past = examples.where(F.col("as_of") <= F.lit(as_of - timedelta(days=HORIZON_DAYS)))
    if past.isEmpty():
        return asked.select("customer_id", F.lit(0.5).alias("return_probability"))
    vectors = VectorAssembler(inputCols=[c for c in examples.columns if c.startswith("x_")], outputCol="x")
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-4, maxIter=50).fit(vectors.transform(past))
    return model.transform(vectors.transform(asked)).select(
        "customer_id", vector_to_array("probability")[1].alias("return_probability"))
