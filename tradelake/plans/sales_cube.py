"""Sales, orders and buyers by month, product category and city, with every subtotal."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.functions.money import exact_money, money_out
from tradelake.plans.oracle_sql import money_sql, silver_date_sql
from tradelake.session import run_folder
from tradelake.sinks.files import parquet_overwrite
from tradelake.sources.files import parquet_scan, read_table

DIMENSIONS = {"month": "all_months", "category": "all_categories", "city": "all_cities"}
_KEYS = [*DIMENSIONS.values(), *DIMENSIONS]


def _cells(held: str, merged: tuple[bool, ...]) -> Column:
    """The distinct cells of the cube that combinations fall in, with the ``merged`` dimensions taken together."""

    def cell(value: Column) -> Column:
        flags = [F.lit(m).alias(flag) for m, flag in zip(merged, DIMENSIONS.values())]
        kept = [F.when(F.lit(not m), value[name]).alias(name) for m, name in zip(merged, DIMENSIONS)]
        return F.struct(*flags, *kept)

    return F.array_distinct(F.transform(held, cell))


def _distinct_per_cell(rows: DataFrame, key: str, alias: str) -> DataFrame:
    """How many values of ``key`` each cell of the cube holds.

    A value's combinations are gathered first, so it moves once and not once for each of the eight levels.  They are
    at most months x categories x cities, however many rows the value has.
    """
    held = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*DIMENSIONS)).alias("held"))
    levels = itertools.product([False, True], repeat=len(DIMENSIONS))
    cells = [_cells("held", merged) for merged in levels]
    return held.select(F.explode(F.concat(*cells)).alias("cell")).groupBy("cell").agg(F.count("*").alias(alias)).select("cell.*", alias)


def sales_cube(items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``total_sales``, ``orders`` and ``buyers`` for every combination of month, category and city and all their subtotals.

    The flags ``all_months``, ``all_categories`` and ``all_cities`` mark dimensions taken together, so a null month, category or city is always a
    value: no readable date, or an unknown product or customer.  A product or customer with several rows counts under its smallest category or city.
    Orders and buyers are counted anew at every level, since one can appear in several cells.  No items give no rows.
    """
    categories = products.groupBy("product_id").agg(F.min("category").alias("category"))
    cities = customers.groupBy("customer_id").agg(F.min("city").alias("city"))
    amount = exact_money("line_total") + exact_money("shipping_fee_item")
    sold = items.select("order_id", "customer_id", "product_id", F.trunc(date_of(items, "order_date"), "month").alias("month"), amount.alias("amount"))
    placed = sold.join(categories, "product_id", "left").join(cities, "customer_id", "left")
    cells = placed.groupBy("order_id", "customer_id", *DIMENSIONS).agg(F.sum("amount").alias("amount"))
    spark = items.sparkSession
    # Read three times below; the joins run once.
    path = run_folder(spark, "sales-cells")
    parquet_overwrite(cells, path)
    cells = parquet_scan(spark, path)

    flags = [F.grouping(name).cast("boolean").alias(flag) for name, flag in DIMENSIONS.items()]
    finest = cells.groupBy(*DIMENSIONS).agg(F.sum("amount").alias("amount"))
    sales = finest.cube(*DIMENSIONS).agg(F.sum("amount").alias("amount"), *flags)
    parts = [sales, _distinct_per_cell(cells, "order_id", "orders"), _distinct_per_cell(cells, "customer_id", "buyers")]
    every = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "buyers")]
    return every.groupBy(*_KEYS).agg(money_out(F.sum("amount")).alias("total_sales"), *counts)


SALES_CUBE_SQL = f"""
WITH sold AS (
  SELECT order_id, customer_id, CAST(date_trunc('month', {silver_date_sql('order_date')}) AS DATE) AS month, category, city,
         {money_sql('line_total')} + {money_sql('shipping_fee_item')} AS amount
  FROM order_items
  LEFT JOIN (SELECT product_id, min(category) AS category FROM products GROUP BY 1) USING (product_id)
  LEFT JOIN (SELECT customer_id, min(city) AS city FROM customers GROUP BY 1) USING (customer_id)
)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories, grouping(city) = 1 AS all_cities, month, category, city,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM sold GROUP BY CUBE (month, category, city)
"""


def run_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(*(read_table(spark, tables_dir, name) for name in ("order_items", "products", "customers")))
