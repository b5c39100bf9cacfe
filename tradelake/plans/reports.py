"""The five gold reports and their close relatives.

Inputs are normally silver tables, but every report is defined for any rows:
each item row pairs with every dimension row of equal key, ids compare
exactly, and null or unknown ids drop out.

**Plan shape.**  Item tables are far larger than dimensions and one product
can hold a tenth of all items.  Each report therefore aggregates the items to
one row per join key *before* joining (Spark combines map-side, so a hot key
is reduced inside every task), and aggregates each dimension to one row per
key with its row count.  Multiplying item partials by that count reproduces
the pair-by-pair result exactly, even when a dimension repeats a key.  Money
is summed as exact decimals and rounded half-up once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.functions.money import exact_money, money_out, ratio_half_up
from tradelake.plans.oracle_sql import money_sql, ratio_half_up_sql, silver_date_sql
from tradelake.sources.files import read_table

COMPLETED = "Completed"
REFUNDED = "Refunded"


def _dimension(dim: DataFrame, key: str, attribute: str, alias: str) -> DataFrame:
    """One row per key: its row count and the smallest value of ``attribute``."""
    return dim.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"), F.min(attribute).alias(alias)
    )


def _times(value: Column, count: Column) -> Column:
    return value * count.cast("decimal(20,0)")


# ---------------------------------------------------------------- daily sales


def daily_sales(items: DataFrame) -> DataFrame:
    """Total sales including shipping per order day, over items of every status.

    A row with a null line total or shipping fee adds nothing; blank, null and
    unreadable dates form one null day.  No ordering and no top-k.
    """
    amount = exact_money("line_total") + exact_money("shipping_fee_item")
    return items.groupBy(date_of(items, "order_date").alias("order_date")).agg(
        money_out(F.sum(amount)).alias("total_sales")
    )


DAILY_SALES_SQL = f"""
SELECT {silver_date_sql('order_date')} AS order_date,
       CAST(round(sum({money_sql('line_total')} + {money_sql('shipping_fee_item')}), 2) AS DOUBLE) AS total_sales
FROM order_items
GROUP BY 1
"""


# ------------------------------------------------------- commission by product


def commission_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Total commission per product name, over items of every status whose product is known.

    Products sharing a name merge into one row; rounding happens only after
    the per-name sum.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum(exact_money("commission_amount")).alias("__commission")
    )
    names = _dimension(products, "product_id", "product_name", "product_name")
    return (
        per_product.join(names, "product_id")
        .groupBy("product_name")
        .agg(money_out(F.sum(_times(F.col("__commission"), F.col("__rows")))).alias("total_commission"))
    )


COMMISSION_BY_PRODUCT_SQL = f"""
WITH names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id),
pairs AS (
  SELECT i.product_id, i.commission_amount
  FROM order_items i JOIN products p ON i.product_id = p.product_id
)
SELECT names.product_name,
       CAST(round(sum({money_sql('pairs.commission_amount')}), 2) AS DOUBLE) AS total_commission
FROM pairs JOIN names ON pairs.product_id = names.product_id
GROUP BY names.product_name
"""


# ------------------------------------------------------------ customers by city


def _completed(items: DataFrame) -> DataFrame:
    return items.filter(F.col("item_status") == F.lit(COMPLETED))


def _customer_city(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(F.min("city").alias("city"))


def buyers_by_city(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per city, the customers with at least one completed item.

    The column keeps the report's historical name ``total_orders`` although it
    counts customers; :func:`orders_by_city` counts orders.
    """
    buyers = _completed(items).select("customer_id").distinct()
    return (
        buyers.join(_customer_city(customers), "customer_id")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )


BUYERS_BY_CITY_SQL = """
WITH buyers AS (
  SELECT DISTINCT i.customer_id
  FROM order_items i JOIN customers c ON i.customer_id = c.customer_id
  WHERE i.item_status = 'Completed'
),
city AS (SELECT customer_id, min(city) AS city FROM customers GROUP BY customer_id)
SELECT city.city, CAST(count(*) AS BIGINT) AS total_orders
FROM buyers JOIN city ON buyers.customer_id = city.customer_id
GROUP BY city.city
"""


def orders_by_city(items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per city, distinct orders with a completed item, counted per customer and summed over the city."""
    per_customer = _completed(items).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("__orders")
    )
    return (
        per_customer.join(_customer_city(customers), "customer_id")
        .groupBy("city")
        .agg(F.sum("__orders").cast("long").alias("total_orders"))
    )


ORDERS_BY_CITY_SQL = """
WITH per_customer AS (
  SELECT i.customer_id, count(DISTINCT i.order_id) AS n
  FROM order_items i JOIN customers c ON i.customer_id = c.customer_id
  WHERE i.item_status = 'Completed'
  GROUP BY i.customer_id
),
city AS (SELECT customer_id, min(city) AS city FROM customers GROUP BY customer_id)
SELECT city.city, CAST(sum(n) AS BIGINT) AS total_orders
FROM per_customer JOIN city ON per_customer.customer_id = city.customer_id
GROUP BY city.city
"""


def approx_orders_by_city(items: DataFrame, customers: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per city, an estimate of the distinct orders with a completed item.

    Each customer's orders become a mergeable HyperLogLog sketch; only those
    small sketches are joined to customers and unioned per city, so the join
    never sees item rows.  ``lg_config_k=14`` keeps the relative standard
    error near 0.8 %; small counts are exact.
    """
    per_customer = _completed(items).groupBy("customer_id").agg(
        F.hll_sketch_agg(F.col("order_id"), lg_config_k).alias("__sketch")
    )
    return (
        per_customer.join(_customer_city(customers), "customer_id")
        .groupBy("city")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("__sketch")).cast("long").alias("total_orders"))
    )


DISTINCT_ORDERS_BY_CITY_SQL = """
WITH city AS (SELECT customer_id, min(city) AS city FROM customers GROUP BY customer_id)
SELECT city.city, CAST(count(DISTINCT i.order_id) AS BIGINT) AS total_orders
FROM order_items i
JOIN customers c ON i.customer_id = c.customer_id
JOIN city ON i.customer_id = city.customer_id
WHERE i.item_status = 'Completed'
GROUP BY city.city
"""


# ------------------------------------------------------- high-return products


def high_return_products(
    items: DataFrame, products: DataFrame, threshold: float = 50.0, refunded_only: bool = False
) -> DataFrame:
    """Products with more than ``threshold`` percent of their units refunded.

    ``return_rate`` is refunded quantity over all quantity (every status),
    times 100, rounded half-up to 2 places; the filter is strict on the
    rounded rate, and a zero or null total is excluded.  ``commission_lost``
    is the commission over every status, or over refunded items only with
    ``refunded_only=True``.
    """
    refunded = F.col("item_status") == F.lit(REFUNDED)
    commission = exact_money("commission_amount")
    per_product = items.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(refunded, F.col("quantity"))), F.lit(0)).cast("long").alias("__refunded"),
        F.sum("quantity").cast("long").alias("__units"),
        F.sum(F.when(refunded, commission) if refunded_only else commission).alias("__commission"),
    )
    names = _dimension(products, "product_id", "product_name", "product_name")
    rate = ratio_half_up(F.col("__refunded") * 100, F.col("__units"))
    return (
        per_product.join(names, "product_id")
        .select(
            "product_id",
            "product_name",
            rate.alias("return_rate"),
            money_out(_times(F.col("__commission"), F.col("__rows"))).alias("commission_lost"),
        )
        .filter(F.col("return_rate") > F.lit(threshold))
    )


def _high_return_sql(refunded_only: bool) -> str:
    commission = (
        f"CASE WHEN item_status = 'Refunded' THEN {money_sql('commission_amount')} END"
        if refunded_only
        else money_sql("commission_amount")
    )
    return f"""
WITH names AS (SELECT product_id, min(product_name) AS product_name FROM products GROUP BY product_id),
pairs AS (
  SELECT i.product_id, i.quantity, i.item_status, i.commission_amount
  FROM order_items i JOIN products p ON i.product_id = p.product_id
),
per_product AS (
  SELECT product_id,
         coalesce(sum(CASE WHEN item_status = 'Refunded' THEN quantity END), 0) AS refunded,
         sum(quantity) AS units,
         sum({commission}) AS commission
  FROM pairs GROUP BY product_id
)
SELECT p.product_id, names.product_name,
       {ratio_half_up_sql('refunded * 100', 'units')} AS return_rate,
       CAST(round(commission, 2) AS DOUBLE) AS commission_lost
FROM per_product p JOIN names ON p.product_id = names.product_id
WHERE {ratio_half_up_sql('refunded * 100', 'units')} > 50
"""


HIGH_RETURN_PRODUCTS_SQL = _high_return_sql(refunded_only=False)
HIGH_RETURN_PRODUCTS_REFUNDED_ONLY_SQL = _high_return_sql(refunded_only=True)


# ------------------------------------------------------------- seller totals


def seller_totals(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller with at least one item-product-seller triple: exact raw total of ``line_total`` and shop name.

    Items are reduced to one row per product, products to one row per
    (product, seller) with its multiplicity, sellers to one row per seller.
    """
    per_product = items.groupBy("product_id").agg(F.sum(exact_money("line_total")).alias("__total"))
    links = products.groupBy("product_id", "seller_id").agg(F.count(F.lit(1)).alias("__links"))
    per_seller = (
        per_product.join(links, "product_id")
        .groupBy("seller_id")
        .agg(F.sum(_times(F.col("__total"), F.col("__links"))).alias("__raw"))
    )
    shops = _dimension(sellers, "seller_id", "shop_name", "shop_name")
    return per_seller.join(shops, "seller_id").select(
        "seller_id", "shop_name", _times(F.col("__raw"), F.col("__rows")).alias("raw_total")
    )


def _mean_parts(totals: DataFrame) -> Column:
    """Scalar subquery: the sum and count of the non-null seller totals."""
    stats = totals.agg(
        F.struct(F.sum("raw_total").alias("s"), F.count("raw_total").alias("n")).alias("stats")
    )
    return stats.scalar()


def below_average_sellers(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sellers whose rounded total sales are strictly below the unrounded mean of all seller totals.

    The mean is compared exactly: ``rounded_total < sum / n`` is evaluated
    as ``rounded_total * n < sum``.  Shop names may repeat across rows.
    """
    totals = seller_totals(items, products, sellers)
    stats = _mean_parts(totals)
    rounded = F.round(F.col("raw_total"), 2)
    return totals.filter(rounded * stats["n"].cast("decimal(20,0)") < stats["s"]).select(
        "shop_name", rounded.cast("double").alias("total_sales")
    )


def seller_sales_vs_average(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every selling seller's total beside the mean of all seller totals (both half-up to 2 places)."""
    totals = seller_totals(items, products, sellers)
    stats = _mean_parts(totals)
    return totals.select(
        "seller_id",
        "shop_name",
        money_out("raw_total").alias("total_sales"),
        ratio_half_up(stats["s"], stats["n"], scale=2).alias("avg_sales"),
    )


_SELLER_TOTALS_SQL = f"""
names AS (SELECT seller_id, min(shop_name) AS shop_name FROM sellers GROUP BY seller_id),
triples AS (
  SELECT p.seller_id, i.line_total
  FROM order_items i
  JOIN products p ON i.product_id = p.product_id
  JOIN sellers s ON p.seller_id = s.seller_id
),
totals AS (
  SELECT t.seller_id, names.shop_name, sum({money_sql('t.line_total')}) AS raw_total
  FROM triples t JOIN names ON t.seller_id = names.seller_id
  GROUP BY t.seller_id, names.shop_name
),
stats AS (SELECT sum(raw_total) AS s, count(raw_total) AS n FROM totals)
"""

BELOW_AVERAGE_SELLERS_SQL = f"""
WITH {_SELLER_TOTALS_SQL}
SELECT totals.shop_name, CAST(round(raw_total, 2) AS DOUBLE) AS total_sales
FROM totals, stats
WHERE round(raw_total, 2) * stats.n < stats.s
"""

SELLER_SALES_VS_AVERAGE_SQL = f"""
WITH {_SELLER_TOTALS_SQL}
SELECT totals.seller_id, totals.shop_name, CAST(round(raw_total, 2) AS DOUBLE) AS total_sales,
       {ratio_half_up_sql('stats.s', 'stats.n')} AS avg_sales
FROM totals, stats
"""


def seller_return_rates(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per selling seller: units sold, units refunded, the refunded share and the commission on refunds.

    Pairs are formed as in the seller totals (item to product to seller);
    ``return_rate`` is refunded units over all units times 100, half-up to 2
    places, null when the units sum to 0 or null.
    """
    refunded = F.col("item_status") == F.lit(REFUNDED)
    per_product = items.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("__units"),
        F.coalesce(F.sum(F.when(refunded, F.col("quantity"))), F.lit(0)).cast("long").alias("__refunded"),
        F.sum(F.when(refunded, exact_money("commission_amount"))).alias("__lost"),
    )
    links = products.groupBy("product_id", "seller_id").agg(F.count(F.lit(1)).alias("__links"))
    per_seller = (
        per_product.join(links, "product_id")
        .groupBy("seller_id")
        .agg(
            F.sum(F.col("__units") * F.col("__links")).alias("__units"),
            F.sum(F.col("__refunded") * F.col("__links")).alias("__refunded"),
            F.sum(_times(F.col("__lost"), F.col("__links"))).alias("__lost"),
        )
    )
    shops = _dimension(sellers, "seller_id", "shop_name", "shop_name")
    return per_seller.join(shops, "seller_id").select(
        "seller_id",
        "shop_name",
        (F.col("__units") * F.col("__rows")).alias("units"),
        (F.col("__refunded") * F.col("__rows")).alias("refunded_units"),
        ratio_half_up(F.col("__refunded") * 100, F.col("__units")).alias("return_rate"),
        money_out(_times(F.col("__lost"), F.col("__rows"))).alias("commission_lost"),
    )


SELLER_RETURN_RATES_SQL = f"""
WITH names AS (SELECT seller_id, min(shop_name) AS shop_name FROM sellers GROUP BY seller_id),
triples AS (
  SELECT p.seller_id, i.quantity, i.item_status, i.commission_amount
  FROM order_items i
  JOIN products p ON i.product_id = p.product_id
  JOIN sellers s ON p.seller_id = s.seller_id
),
per_seller AS (
  SELECT seller_id, sum(quantity) AS units,
         coalesce(sum(CASE WHEN item_status = 'Refunded' THEN quantity END), 0) AS refunded,
         sum(CASE WHEN item_status = 'Refunded' THEN {money_sql('commission_amount')} END) AS lost
  FROM triples GROUP BY seller_id
)
SELECT p.seller_id, names.shop_name, CAST(units AS BIGINT) AS units, CAST(refunded AS BIGINT) AS refunded_units,
       {ratio_half_up_sql('refunded * 100', 'units')} AS return_rate,
       CAST(round(lost, 2) AS DOUBLE) AS commission_lost
FROM per_seller p JOIN names ON p.seller_id = names.seller_id
"""


# ------------------------------------------------------------ enriched items


def enriched_order_items(items: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order items with their product name, seller and shop name, one row per item-product-seller triple.

    The two dimensions are joined first, so the large item table is shuffled
    once; adaptive execution splits the partition of a hot product.
    """
    catalogue = products.select("product_id", "product_name", "seller_id").join(
        sellers.select("seller_id", "shop_name"), "seller_id"
    )
    return items.join(catalogue, "product_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "quantity",
        "line_total",
        "item_status",
        date_of(items, "order_date").alias("order_date"),
        "product_name",
        "seller_id",
        "shop_name",
    )


ENRICHED_ORDER_ITEMS_SQL = f"""
SELECT i.order_item_id, i.order_id, i.product_id, i.customer_id, i.quantity, i.line_total, i.item_status,
       {silver_date_sql('i.order_date')} AS order_date, p.product_name, p.seller_id, s.shop_name
FROM order_items i
JOIN products p ON i.product_id = p.product_id
JOIN sellers s ON p.seller_id = s.seller_id
"""


# ------------------------------------------------------------ campaign sales


def campaign_sales(items: DataFrame, product_campaigns: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign: the items sold under it, their units and exact sales, beside its budget.

    Items link to a campaign through ``product_campaign_id`` (a number on the
    item, an id in ``product_campaigns``); links to unknown campaign entries or
    unknown campaigns drop out, as do items without a link.  Items are reduced
    to one row per link id before the joins, and repeated link or campaign ids
    multiply pairs exactly as a row-by-row join would.
    """
    per_link = (
        items.filter(F.col("product_campaign_id").isNotNull())
        .groupBy("product_campaign_id")
        .agg(
            F.count(F.lit(1)).alias("__items"),
            F.sum("quantity").cast("long").alias("__units"),
            F.sum(exact_money("line_total")).alias("__sales"),
        )
    )
    links = (
        product_campaigns.select(F.col("product_campaign_id").cast("double").alias("product_campaign_id"), "campaign_id")
        .groupBy("product_campaign_id", "campaign_id")
        .agg(F.count(F.lit(1)).alias("__links"))
    )
    per_campaign = (
        per_link.join(links, "product_campaign_id")
        .groupBy("campaign_id")
        .agg(
            F.sum(F.col("__items") * F.col("__links")).alias("__items"),
            F.sum(F.col("__units") * F.col("__links")).alias("__units"),
            F.sum(_times(F.col("__sales"), F.col("__links"))).alias("__sales"),
        )
    )
    return per_campaign.join(campaigns, "campaign_id").select(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        F.col("__items").cast("long").alias("items"),
        F.col("__units").alias("units"),
        money_out("__sales").alias("total_sales"),
        "budget",
    )


CAMPAIGN_SALES_SQL = f"""
SELECT c.campaign_id, c.campaign_name, c.campaign_type,
       CAST(count(*) AS BIGINT) AS items,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(round(sum({money_sql('i.line_total')}), 2) AS DOUBLE) AS total_sales,
       c.budget
FROM order_items i
JOIN product_campaigns pc ON i.product_campaign_id = CAST(pc.product_campaign_id AS DOUBLE)
JOIN campaigns c ON pc.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.campaign_name, c.campaign_type, c.budget
"""


def campaign_quota_use(items: DataFrame, product_campaigns: DataFrame) -> DataFrame:
    """Per product campaign entry: units sold under it against its quota.

    ``units_sold`` sums the quantity of the items linked to the entry (null
    quantities add nothing; 0 when no item is linked); ``over_quota`` is true
    when a quota is set and exceeded, null when the entry has no quota.
    """
    sold = (
        items.filter(F.col("product_campaign_id").isNotNull())
        .groupBy("product_campaign_id")
        .agg(F.sum("quantity").cast("long").alias("__units"))
    )
    entries = product_campaigns.select(
        "product_campaign_id", "campaign_id", "product_id", "quota",
        F.col("product_campaign_id").cast("double").alias("__link"),
    )
    joined = entries.join(
        sold.withColumnRenamed("product_campaign_id", "__link"), "__link", "left"
    )
    units = F.coalesce(F.col("__units"), F.lit(0)).cast("long")
    return joined.select(
        "product_campaign_id",
        "campaign_id",
        "product_id",
        units.alias("units_sold"),
        "quota",
        (units > F.col("quota")).alias("over_quota"),
    )


CAMPAIGN_QUOTA_USE_SQL = """
WITH sold AS (
  SELECT product_campaign_id, sum(quantity) AS units FROM order_items
  WHERE product_campaign_id IS NOT NULL GROUP BY product_campaign_id
)
SELECT pc.product_campaign_id, pc.campaign_id, pc.product_id,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold, pc.quota,
       coalesce(s.units, 0) > pc.quota AS over_quota
FROM product_campaigns pc LEFT JOIN sold s ON s.product_campaign_id = CAST(pc.product_campaign_id AS DOUBLE)
"""


GOLD_REPORTS = (
    "daily_sales",
    "commission_by_product",
    "buyers_by_city",
    "high_return_products",
    "below_average_sellers",
)


def gold_reports(items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame) -> dict:
    """The five published reports, by name, over silver tables."""
    return {
        "daily_sales": daily_sales(items),
        "commission_by_product": commission_by_product(items, products),
        "buyers_by_city": buyers_by_city(items, customers),
        "high_return_products": high_return_products(items, products),
        "below_average_sellers": below_average_sellers(items, products, sellers),
    }


# ------------------------------------------------ runs over a folder of tables
#
# Each ``run_*`` function reads the source tables it needs from a folder of
# ``<name>.parquet`` tables and returns the report as a lazy DataFrame.


def _tables(spark, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def run_daily_sales(spark, tables_dir: str) -> DataFrame:
    return daily_sales(*_tables(spark, tables_dir, "order_items"))


def run_commission_by_product(spark, tables_dir: str) -> DataFrame:
    return commission_by_product(*_tables(spark, tables_dir, "order_items", "products"))


def run_buyers_by_city(spark, tables_dir: str) -> DataFrame:
    return buyers_by_city(*_tables(spark, tables_dir, "order_items", "customers"))


def run_orders_by_city(spark, tables_dir: str) -> DataFrame:
    return orders_by_city(*_tables(spark, tables_dir, "order_items", "customers"))


def run_approx_orders_by_city(spark, tables_dir: str) -> DataFrame:
    return approx_orders_by_city(*_tables(spark, tables_dir, "order_items", "customers"))


def run_high_return_products(spark, tables_dir: str) -> DataFrame:
    return high_return_products(*_tables(spark, tables_dir, "order_items", "products"))


def run_high_return_products_refunded_only(spark, tables_dir: str) -> DataFrame:
    return high_return_products(*_tables(spark, tables_dir, "order_items", "products"), refunded_only=True)


def run_below_average_sellers(spark, tables_dir: str) -> DataFrame:
    return below_average_sellers(*_tables(spark, tables_dir, "order_items", "products", "sellers"))


def run_seller_sales_vs_average(spark, tables_dir: str) -> DataFrame:
    return seller_sales_vs_average(*_tables(spark, tables_dir, "order_items", "products", "sellers"))


def run_enriched_order_items(spark, tables_dir: str) -> DataFrame:
    return enriched_order_items(*_tables(spark, tables_dir, "order_items", "products", "sellers"))


def run_campaign_sales(spark, tables_dir: str) -> DataFrame:
    return campaign_sales(*_tables(spark, tables_dir, "order_items", "product_campaigns", "campaigns"))


PUBLISHED_REPORT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({sql})"
    for name, sql in (
        ("daily_sales", DAILY_SALES_SQL),
        ("commission_by_product", COMMISSION_BY_PRODUCT_SQL),
        ("buyers_by_city", BUYERS_BY_CITY_SQL),
        ("high_return_products", HIGH_RETURN_PRODUCTS_SQL),
        ("below_average_sellers", BELOW_AVERAGE_SELLERS_SQL),
    )
)


def run_seller_return_rates(spark, tables_dir: str) -> DataFrame:
    return seller_return_rates(*_tables(spark, tables_dir, "order_items", "products", "sellers"))


def run_campaign_quota_use(spark, tables_dir: str) -> DataFrame:
    return campaign_quota_use(*_tables(spark, tables_dir, "order_items", "product_campaigns"))
