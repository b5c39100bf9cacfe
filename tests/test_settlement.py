import pytest

from stored_tables import  tables
from tradelake.plans import jobs, reports
from tradelake.plans.lake import Lake
from tradelake.sources.files import read_table


def test_incremental_load_brings_new_sellers_to_the_reports(spark, scratch):
    folder, lake = tables("sf0.001"), Lake(scratch)
    names = ("customers", "products", "order_items", "sellers")
    jobs.full_load(spark, {n: read_table(spark, folder, n) for n in names}, lake)
    stored = [read_table(spark, folder, n) for n in names[:3]]
    feed = read_table(spark, folder, "seller_feed")
    first = dict(tuple(r) for r in jobs.incremental_load(spark, lake, *stored, feed).collect())
    again = dict(tuple(r) for r in jobs.incremental_load(spark, Lake(scratch), *stored, feed).collect())
    assert first["sellers"] > 0 and set(again.values()) == {0}
    bronze = {n: spark.read.parquet(lake.bronze(n)) for n in names}
    totals = reports.seller_sales_vs_average(bronze["order_items"], bronze["products"], bronze["sellers"])
    new = feed.join(read_table(spark, folder, "sellers"), "seller_id", "left_anti")
    assert not totals.join(new, "seller_id", "left_semi").isEmpty()


def test_unknown_feed_column_is_refused(spark):
    stored = spark.createDataFrame([("S1",)], "seller_id string")
    with pytest.raises(ValueError, match="rating"):
        jobs.conform(stored.selectExpr("seller_id", "1 AS rating"), stored.schema)
