import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans.reports import run_daily_sales
from tradelake.plans.sales_cube import SALES_CUBE_SQL, run_sales_cube, sales_cube


def test_null_values_and_subtotals_stay_apart(spark):
    items = spark.createDataFrame(
        [(1, "C1", "P1", "2024-01-31", 1.1, 0.2), (1, "C1", "P2", "", 2.0, 0.0), (None, None, "P9", "2024-01-02", 5.0, None)],
        "order_id long, customer_id string, product_id string, order_date string, line_total double, shipping_fee_item double",
    )
    products = spark.createDataFrame([("P1", "b"), ("P1", "a"), ("P2", None)], "product_id string, category string")
    customers = spark.createDataFrame([("C1", "X")], "customer_id string, city string")
    rows = {tuple(r)[:3] + tuple(str(v) for v in tuple(r)[3:6]): tuple(r)[6:] for r in sales_cube(items, products, customers).collect()}
    assert rows[True, True, True, "None", "None", "None"] == (3.3, 1, 1)
    assert rows[True, False, True, "None", "None", "None"] == (2.0, 1, 1)
    assert rows[False, False, False, "2024-01-01", "None", "None"] == (None, 0, 0)
    assert rows[False, True, True, "2024-01-01", "None", "None"] == (1.3, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_and_the_daily_sales(spark, folder):
    cube = run_sales_cube(spark, tables(folder)).cache()
    ok, n = same_rows(cube, duck(tables(folder)), SALES_CUBE_SQL)
    assert ok and n > 0
    total = cube.filter("all_months and all_categories and all_cities").first().total_sales
    daily = run_daily_sales(spark, tables(folder)).selectExpr("sum(cast(total_sales as decimal(20,2)))").first()[0]
    assert total == float(daily)
