import datetime as dt

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.plans.campaign_uplift import CAMPAIGN_UPLIFT_SQL, campaign_uplift, run_campaign_uplift


def test_open_future_and_backward_campaigns(spark):
    day = dt.date.fromisoformat
    campaigns = spark.createDataFrame(
        [(1, day("2024-03-01"), None), (2, day("2024-04-01"), day("2024-04-09")), (3, day("2024-03-02"), day("2024-03-01")), (4, day("2024-03-01"), day("2024-03-01"))],
        "campaign_id int, start_date date, end_date date",
    )
    pairs = spark.createDataFrame([(c, "P") for c in (1, 1, 2, 3, 4, 99)] + [(1, "Q")], "campaign_id int, product_id string")
    sold = [("P", "2024-03-01", 6), ("P", "2024-03-10", 4), ("P", "2024-02-29", 14), ("P", "2024-02-02", 14), ("P", "2024-02-01", 100), ("P", None, 9), ("P", "2024-03-02", None)]
    items = spark.createDataFrame(sold, "product_id string, order_date string, quantity int")
    got = {(r.campaign_id, r.product_id): tuple(r)[2:] for r in campaign_uplift(campaigns, pairs, items).collect()}
    assert got == {
        (1, "P"): (10, 10, 28, 1.0), (1, "Q"): (10, 0, 0, None), (2, "P"): (0, 0, 4, None), (3, "P"): (0, 0, 20, None), (4, "P"): (1, 6, 28, 6.0),
    }
    assert {tuple(r)[2:] for r in campaign_uplift(campaigns, pairs, items.filter("false")).collect()} == {(0, 0, 0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, folder):
    ok, n = same_rows(run_campaign_uplift(spark, tables(folder)), duck(tables(folder)), CAMPAIGN_UPLIFT_SQL)
    assert ok and n > 0
