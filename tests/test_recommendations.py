"""Offers for customers: the reference SQL, what they may not contain, and how often they are bought later."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_connection
from tillroll.config import SummaryConfig
from tillroll.functions.text import is_identified
from tillroll.operators.net_sales import net_sales_lines
from tillroll.operators.recommendations import ITEM_RECOMMENDATIONS_SQL, item_recommendations
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import read_sales_tables

CFG = SummaryConfig()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers_match_reference_sql(spark, data_dir, scratch, folder):
    root = f"{data_dir}/{folder}"
    tables = read_sales_tables(spark, root)
    found = item_recommendations(net_sales_lines(tables, CFG), tables, TableStore(spark, scratch))
    assert_same_rows(found, duck_connection(root), ITEM_RECOMMENDATIONS_SQL)


def test_offers_are_bought_as_often_as_the_most_popular_items(spark, data_dir, scratch):
    tables, store = read_sales_tables(spark, f"{data_dir}/sf0.1"), TableStore(spark, scratch)
    april = replace(CFG, window_start=CFG.window_end.replace(month=4, day=1), window_end=CFG.window_end.replace(month=4, day=30))
    known = store.write(net_sales_lines(tables, CFG), "lines")
    later = net_sales_lines(tables, april).select("customer_id", "item_id").distinct()
    offers = store.write(item_recommendations(known, tables, store), "offers")
    bought = known.where(is_identified()).select("customer_id", "item_id").distinct()
    assert offers.join(bought, ["customer_id", "item_id"]).isEmpty()
    customers = bought.select("customer_id").distinct().count()
    assert offers.count() == 10 * customers == offers.select("customer_id", "item_id").distinct().count()
    # The plain list: popular items in order. Nobody's ten reach past as many items as the customer has bought, and ten more.
    popular = bought.groupBy("item_id").count().select("item_id", F.row_number().over(Window.orderBy(F.desc("count"), "item_id")).alias("place"))
    places = bought.join(popular, "item_id").groupBy("customer_id").agg(F.collect_list("place").alias("had"))
    plain = places.select("customer_id", F.explode(F.slice(F.array_except(F.sequence(F.lit(1), F.size("had") + 10), "had"), 1, 10)).alias("place"))
    plain_hits = plain.join(popular, "place").join(later, ["customer_id", "item_id"]).count()
    hits = offers.join(later, ["customer_id", "item_id"]).count()
    print("hits", hits, "plain", plain_hits)
    assert hits >= 0.9 * plain_hits > 0
