import datetime as dt

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans import reports as R

# The worked example: silver rows chosen to hit every report rule.
ITEMS = [
    (1, 10, "P1", "C1", 1, 100.00, 10.00, 5.00, "Completed", "2025-01-01"),
    (2, 11, "P1", "C1", 3, 300.00, 10.00, 15.00, "Refunded", "2025-01-01"),
    (3, 12, "P2", "C1", 1, 50.00, 5.00, 2.50, "Completed", "2025-01-02"),
    (4, 13, "P2", "C2", 1, 50.00, 5.00, 2.50, "Refunded", "2025-01-02"),
    (5, 14, "P3", "C2", 2, 900.00, None, 45.00, "Completed", "2025-01-02"),
    (6, 15, "P3", "C3", 1, 450.00, 20.00, 22.50, "Cancelled", "2025-01-03"),
    (7, 16, "P9", None, 1, 30.00, 3.00, 1.50, "Completed", None),
    (8, 17, "P4", "C3", 0, 0.00, 0.00, 0.00, "Refunded", "2025-01-03"),
]
ITEM_SCHEMA = (
    "order_item_id long, order_id long, product_id string, customer_id string, quantity int, "
    "line_total double, shipping_fee_item double, commission_amount double, item_status string, order_date string"
)


@pytest.fixture
def example(spark):
    items = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    products = spark.createDataFrame(
        [("P1", "Lamp", "S1"), ("P2", "Lamp", "S2"), ("P3", "Desk", "S3"), ("P4", "Rug", "S1")],
        "product_id string, product_name string, seller_id string",
    )
    customers = spark.createDataFrame([("C1", "Alpha"), ("C2", "Alpha"), ("C3", "Beta")], "customer_id string, city string")
    sellers = spark.createDataFrame(
        [("S1", "North"), ("S2", "North"), ("S3", "East"), ("S4", "West")], "seller_id string, shop_name string"
    )
    return items, products, customers, sellers


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_daily_sales_example(example):
    items, *_ = example
    assert rows(R.daily_sales(items)) == sorted(
        [(dt.date(2025, 1, 1), 420.0), (dt.date(2025, 1, 2), 110.0), (dt.date(2025, 1, 3), 470.0), (None, 33.0)],
        key=repr,
    )


def test_commission_by_product_example(example):
    items, products, *_ = example
    assert rows(R.commission_by_product(items, products)) == sorted([("Lamp", 25.0), ("Desk", 67.5), ("Rug", 0.0)], key=repr)


def test_city_counts_example(example):
    items, _, customers, _ = example
    assert rows(R.buyers_by_city(items, customers)) == [("Alpha", 2)]
    assert rows(R.orders_by_city(items, customers)) == [("Alpha", 3)]
    assert rows(R.approx_orders_by_city(items, customers)) == [("Alpha", 3)]


def test_high_return_products_example(example):
    items, products, *_ = example
    assert rows(R.high_return_products(items, products)) == [("P1", "Lamp", 75.0, 20.0)]
    assert rows(R.high_return_products(items, products, refunded_only=True)) == [("P1", "Lamp", 75.0, 15.0)]


def test_seller_reports_example(example):
    items, products, _, sellers = example
    assert rows(R.below_average_sellers(items, products, sellers)) == [("North", 100.0), ("North", 400.0)]
    vs = rows(R.seller_sales_vs_average(items, products, sellers))
    assert vs == [("S1", "North", 400.0, 616.67), ("S2", "North", 100.0, 616.67), ("S3", "East", 1350.0, 616.67)]


def test_repeated_dimension_keys_multiply_pairs(spark, example):
    items, products, customers, sellers = example
    doubled = products.unionByName(products.filter("product_id = 'P3'"))
    # Desk now pairs twice with every P3 item.
    assert dict(rows(R.commission_by_product(items, doubled)))["Desk"] == 135.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run,sql",
    [
        (R.run_daily_sales, R.DAILY_SALES_SQL),
        (R.run_commission_by_product, R.COMMISSION_BY_PRODUCT_SQL),
        (R.run_buyers_by_city, R.BUYERS_BY_CITY_SQL),
        (R.run_orders_by_city, R.ORDERS_BY_CITY_SQL),
        (R.run_high_return_products, R.HIGH_RETURN_PRODUCTS_SQL),
        (R.run_high_return_products_refunded_only, R.HIGH_RETURN_PRODUCTS_REFUNDED_ONLY_SQL),
        (R.run_below_average_sellers, R.BELOW_AVERAGE_SELLERS_SQL),
        (R.run_seller_sales_vs_average, R.SELLER_SALES_VS_AVERAGE_SQL),
        (R.run_enriched_order_items, R.ENRICHED_ORDER_ITEMS_SQL),
        (R.run_campaign_sales, R.CAMPAIGN_SALES_SQL),
        (R.run_seller_return_rates, R.SELLER_RETURN_RATES_SQL),
        (R.run_campaign_quota_use, R.CAMPAIGN_QUOTA_USE_SQL),
    ],
)
def test_reports_match_duckdb(spark, folder, run, sql):
    ok, n = same_rows(run(spark, tables(folder)), duck(tables(folder)), sql)
    assert ok and n > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_orders_within_bound(spark, folder):
    exact = dict(duck(tables(folder)).execute(R.DISTINCT_ORDERS_BY_CITY_SQL).fetchall())
    approx = dict(tuple(r) for r in R.run_approx_orders_by_city(spark, tables(folder)).collect())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)


def test_reports_do_not_depend_on_partitioning(spark):
    items = spark.read.parquet(f"{tables('odd')}/order_items.parquet")
    products = spark.read.parquet(f"{tables('odd')}/products.parquet")
    a = rows(R.high_return_products(items, products))
    b = rows(R.high_return_products(items.repartition(13, "order_id"), products.repartition(3)))
    assert a == b
