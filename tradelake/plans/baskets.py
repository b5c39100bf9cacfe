"""Which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.sources.files import read_table

# Products of one order that a task pairs at once; larger orders are cut into parts of about this size.
BASKET_PRODUCTS = 512


def products_bought_together(items: DataFrame, basket_products: int = BASKET_PRODUCTS) -> DataFrame:
    """Every pair of products that some order holds, with how many orders do and how far that exceeds chance.

    An order holds a product once, however many of its rows say so; rows without an order or a product are left out.  ``lift`` is the number
    of orders with both products over the number expected if products were spread over orders at random.

    Pairs are formed inside each order and counted in the same task before they move.  An order with very many products is cut into parts, and each
    two of its parts are paired in a row of their own, which any task can take.
    """
    held = items.filter("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    large = held.groupBy("order_id").count().filter(F.col("count") > basket_products)
    large = large.select("order_id", F.ceil(F.col("count") / basket_products).cast("int").alias("parts"))
    part = F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("product_id"), F.col("parts")))
    cut = held.join(large, "order_id", "left").withColumn("part", part.cast("int"))
    baskets = cut.groupBy("order_id", "part", "parts").agg(F.sort_array(F.collect_list("product_id")).alias("products"))

    each = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    within = each.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    several = baskets.filter("parts is not null")
    others = several.select("order_id", F.col("part").alias("other"), F.col("products").alias("more"))
    across = several.join(others, "order_id").filter("part < other").select("more", F.explode("products").alias("x"))
    across = across.select("x", F.explode("more").alias("y")).select(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b"))

    pairs = within.union(across).groupBy("product_a", "product_b").agg(F.count("*").alias("orders"))
    holding = held.groupBy("product_id").agg(F.count("*").alias("held"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(f"product_{side}"), F.col("held").alias(f"orders_{side}")), f"product_{side}")
    all_orders = held.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
holding AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
  FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY ALL
)
SELECT product_a, product_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(p.orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM held) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs p JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b
"""


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, tables_dir, "order_items"))
