"""Items to offer each customer, learned from what customers with similar purchases buy.

Customers are alike if the same department stands out in what they buy. Each such
group ranks all items by how many of its members bought them. A customer's offers
are the first places of the group's list that the customer hasn't bought. With b
bought items, these lie among the first b + 10 places, so the free places are found from
the customer's own places alone, and no customer meets the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_identified
from tillroll.operators.department_mix import item_departments
from tillroll.operators.summary_sql import NET_SALES_LINES_SQL
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import SalesTables

# Purchases of an average customer that are added to a customer's own when their department is chosen,
# and buyers with average taste that are added to a group's own when its list is ranked.
CUSTOMER_PRIOR = 20
GROUP_PRIOR = 500


def customer_groups(bought: DataFrame, departments: DataFrame) -> DataFrame:
    """The department of each customer whose share of their items exceeds the usual share most (ties: smallest id)."""
    counts = (bought.join(departments, "item_id").groupBy("customer_id", "department_id").agg(F.count(F.lit(1)).alias("n")))
    usual = (counts.groupBy("department_id").agg(F.sum("n").alias("n_usual"))
             .withColumn("share", F.col("n_usual") / F.sum("n_usual").over(Window.partitionBy(F.lit(0)))).drop("n_usual"))
    total = F.sum("n").over(Window.partitionBy("customer_id"))
    excess = (F.col("n") + CUSTOMER_PRIOR * F.col("share")) / ((total + CUSTOMER_PRIOR) * F.col("share"))
    return (counts.join(usual, "department_id")
            .select("customer_id", F.struct(excess.alias("excess"), (-F.col("department_id")).alias("order")).alias("choice"))
            .groupBy("customer_id").agg((-F.max("choice")["order"]).alias("group")))


def group_lists(bought: DataFrame) -> DataFrame:
    """Every item's ``place`` in the list of every group, from 1; items that a group never buys follow the general taste."""
    members = {r[0]: r[1] for r in bought.groupBy("group").agg(F.countDistinct("customer_id")).collect()}  # one for each department
    groups = F.array(*[F.struct(F.lit(g), F.lit(n)) for g, n in members.items()]).cast("array<struct<group:int,members:bigint>>")
    items = (bought.groupBy("group", "item_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("item_id").agg(F.sum("n").alias("n_all"), F.map_from_entries(F.collect_list(F.struct("group", "n"))).alias("by_group"))
             .select("item_id", "n_all", "by_group", F.inline(groups)))
    own = F.coalesce(F.col("by_group")[F.col("group")], F.lit(0))
    liking = (own + GROUP_PRIOR * (F.col("n_all") / float(sum(members.values()) or 1))) / (F.col("members") + GROUP_PRIOR)
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("liking"), "item_id"))
    return items.select("group", "item_id", liking.alias("liking")).select("group", "item_id", place.alias("place"))


def item_recommendations(lines: DataFrame, tables: SalesTables, store: TableStore, offers: int = 10) -> DataFrame:
    """The ``offers`` best items for each identified customer that they haven't bought, by ``rank`` from 1.

    ``lines`` are net sales lines. A customer gets fewer only if fewer items are left. ``store`` keeps the
    distinct customers' items and the lists, as both are read more than once.
    """
    bought = store.write(lines.where(is_identified()).select("customer_id", "item_id").distinct(), "bought_items")
    groups = customer_groups(bought, item_departments(tables).select("item_id", "department_id"))
    grouped = store.write(bought.join(groups, "customer_id"), "grouped_items")
    lists = store.write(group_lists(grouped), "group_lists")
    places = F.collect_list("place")
    free = F.slice(F.array_except(F.sequence(F.lit(1), F.size("places") + offers), "places"), 1, offers)
    return (grouped.join(lists, ["group", "item_id"]).groupBy("customer_id", "group").agg(places.alias("places"))
            .select("customer_id", "group", F.posexplode(free).alias("before", "place"))
            .join(lists, ["group", "place"])
            .select("customer_id", (F.col("before") + 1).alias("rank"), "item_id"))


ITEM_RECOMMENDATIONS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, item_id FROM ({NET_SALES_LINES_SQL}) l WHERE rtrim(customer_id, ' ') <> ''),
     d AS (SELECT b.customer_id, s.department_id, count(*) AS n
           FROM b JOIN item_detail i USING (item_id) JOIN subdepartment s USING (subdepartment_id) GROUP BY ALL),
     u AS (SELECT department_id, sum(n) / (SELECT CAST(sum(n) AS DOUBLE) FROM d) AS share FROM d GROUP BY ALL),
     e AS (SELECT customer_id, department_id,
                  (n + {CUSTOMER_PRIOR} * share) / ((sum(n) OVER (PARTITION BY customer_id) + {CUSTOMER_PRIOR}) * share) AS excess
           FROM d JOIN u USING (department_id)),
     g AS (SELECT customer_id, department_id AS grp FROM e
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY excess DESC, department_id) = 1),
     m AS (SELECT grp, count(*) AS members FROM g GROUP BY grp),
     a AS (SELECT item_id, count(*) AS n_all FROM b GROUP BY item_id),
     o AS (SELECT grp, item_id, count(*) AS n FROM b JOIN g USING (customer_id) GROUP BY ALL),
     p AS (SELECT m.grp, a.item_id, (coalesce(o.n, 0) + {GROUP_PRIOR} * (n_all / CAST((SELECT count(*) FROM g) AS DOUBLE)))
                  / (members + {GROUP_PRIOR}) AS liking
           FROM m CROSS JOIN a LEFT JOIN o ON o.grp = m.grp AND o.item_id = a.item_id)
SELECT g.customer_id, CAST(row_number() OVER (PARTITION BY g.customer_id ORDER BY liking DESC, p.item_id) AS INT) AS rank, p.item_id
FROM g JOIN p USING (grp) ANTI JOIN b ON b.customer_id = g.customer_id AND b.item_id = p.item_id
QUALIFY rank <= 10"""
