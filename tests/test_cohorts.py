import datetime as dt

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans.cohorts import CUSTOMER_COHORTS_SQL, customer_cohorts, run_customer_cohorts

SCHEMA = "customer_id string, item_status string, order_date string"


def test_months_far_apart_and_rows_that_do_not_count(spark):
    rows = [
        ("A", "Completed", "2024-01-31"), ("A", "Completed", "2024-02-01 10:00:00"), ("A", "Completed", "2031-03-05"),
        ("B", "Completed", "2024-01-01"), ("B", "Cancelled", "2024-02-01"), ("C", "Completed", "2024-02-30"),
        ("", "Completed", "2024-01-01"), (None, "Completed", "2024-01-01"), ("D", None, "2024-01-01"), ("E", "Completed", "2024/01/01"),
    ]
    items = spark.createDataFrame(rows, SCHEMA)
    january = dt.date(2024, 1, 1)
    expected = [(january, 0, 2, 2, 1.0), (january, 1, 1, 2, 0.5), (january, 86, 1, 2, 0.5)]
    assert sorted(map(tuple, customer_cohorts(items).collect())) == expected
    assert sorted(map(tuple, customer_cohorts(items.union(items)).collect())) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    ok, n = same_rows(run_customer_cohorts(spark, tables(folder)), duck(tables(folder)), CUSTOMER_COHORTS_SQL)
    assert ok and n > 0
