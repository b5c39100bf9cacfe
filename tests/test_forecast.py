import pytest
from pyspark.sql import functions as F

from stored_tables import duck, tables
from tradelake.functions.dates import date_of
from tradelake.plans.forecast import demand_forecast, run_demand_forecast
from tradelake.plans.oracle_sql import silver_date_sql
from tradelake.sources.files import read_table

WINDOWS_SQL = f"""
WITH sold AS (SELECT product_id, quantity, item_status, {silver_date_sql('order_date')} AS day FROM order_items),
aged AS (SELECT product_id, quantity, (SELECT max(day) FROM sold) - day AS age FROM sold WHERE item_status = 'Completed')
SELECT p.product_id, coalesce(sum(quantity) FILTER (WHERE age < 28), 0), coalesce(sum(quantity) FILTER (WHERE age BETWEEN 28 AND 55), 0)
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) p LEFT JOIN aged ON aged.product_id = p.product_id GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_backtest_beats_repeating_the_previous_weeks(spark, folder):
    got = {r.product_id: r for r in run_demand_forecast(spark, tables(folder)).collect()}
    expected = {p: (sold, before) for p, sold, before in duck(tables(folder)).execute(WINDOWS_SQL).fetchall()}
    assert {p: r.sold for p, r in got.items()} == {p: sold for p, (sold, _) in expected.items()}
    missed = sum(abs(r.backtest - r.sold) for r in got.values())
    assert missed <= sum(abs(before - sold) for sold, before in expected.values())
    total = sum(r.sold for r in got.values())
    assert abs(sum(r.backtest for r in got.values()) - total) <= 0.4 * total
    assert min(min(r.backtest, r.forecast) for r in got.values()) >= 0


def test_last_weeks_do_not_reach_the_backtest(spark):
    items, products = (read_table(spark, tables("odd"), name) for name in ("order_items", "products"))
    day = date_of(items, "order_date")
    last = items.agg(F.max(day)).first()[0]
    more = items.withColumn("quantity", F.when(F.date_diff(F.lit(last), day) < 28, F.col("quantity") * 50 + 3).otherwise(F.col("quantity")))
    results = [{r.product_id: r for r in demand_forecast(df, products).collect()} for df in (items, more)]
    assert results[0] and {p: r.backtest for p, r in results[0].items()} == {p: r.backtest for p, r in results[1].items()}
    assert results[0] != results[1]


def test_without_items_nothing_is_expected(spark):
    items = read_table(spark, tables("odd"), "order_items").filter("false")
    products = spark.createDataFrame([("P",), ("P",), (None,)], "product_id string")
    assert [tuple(r) for r in demand_forecast(items, products).collect()] == [("P", 0, 0.0, 0.0)]
