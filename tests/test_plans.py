"""Physical-plan checks: the properties the jobs rely on at cluster scale."""

import contextlib
import io

from stored_tables import tables
from tradelake.operators.cleaning import clean_order_items
from tradelake.plans import reports as R
from tradelake.sources.files import read_table


def plan(df) -> str:
    """The physical plan as a tree printed root first, so a child operator appears below its parent."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_daily_sales_prunes_columns_and_sums_before_the_shuffle(spark):
    text = plan(R.run_daily_sales(spark, tables("sf0.001")))
    assert "ReadSchema: struct<line_total:double,shipping_fee_item:double,order_date:string>" in text
    assert text.index("partial_sum") > text.index("Exchange")


def test_completed_filter_reaches_the_scan(spark):
    text = plan(R.run_buyers_by_city(spark, tables("sf0.001")))
    assert "EqualTo(item_status,Completed)" in text


def test_reports_run_without_python(spark):
    folder = tables("sf0.001")
    for run in (R.run_commission_by_product, R.run_high_return_products, R.run_orders_by_city, R.run_enriched_order_items):
        text = plan(run(spark, folder))
        assert "Python" not in text and "ArrowEval" not in text


def test_seller_mean_is_a_subquery_not_a_global_window(spark):
    text = plan(R.run_below_average_sellers(spark, tables("sf0.001")))
    assert "Subquery" in text
    assert "Window" not in text


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    text = plan(clean_order_items(read_table(spark, tables("sf0.001"), "order_items")))
    exchange = text.index("Exchange")
    assert text.count("WindowGroupLimit") >= 2 and text.rindex("WindowGroupLimit") > exchange


def test_enriched_items_shuffle_the_item_table_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan(R.run_enriched_order_items(spark, tables("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    item_scans = [line for line in text.splitlines() if "order_items.parquet" in line]
    assert len(item_scans) == 1
    assert text.count("Exchange hashpartitioning(product_id") == 2
    assert text.count("Exchange hashpartitioning(seller_id") == 2


def test_the_date_mark_reaches_the_scan_as_a_literal(spark, scratch):
    import datetime as dt

    from tradelake.operators.incremental import rows_after_mark

    landed = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 3))], "order_item_id long, order_date date"
    )
    landed.write.parquet(f"{scratch}/landing")
    picked = rows_after_mark(spark.read.parquet(f"{scratch}/landing"), dt.date(2025, 1, 2))
    assert "GreaterThan(order_date,2025-01-02)" in plan(picked)
    assert [r[0] for r in picked.collect()] == [2]


def test_a_small_delta_never_moves_the_stored_keys(spark, scratch):
    from tradelake.operators.relational import new_records

    spark.range(100_000).withColumnRenamed("id", "key").write.parquet(f"{scratch}/stored")
    spark.range(99_990, 100_020).withColumnRenamed("id", "key").write.parquet(f"{scratch}/delta")
    stored, delta = (spark.read.parquet(f"{scratch}/{n}") for n in ("stored", "delta"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
        fresh = new_records(delta, stored, ["key"])
        text = plan(fresh)
        assert fresh.count() == 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # Stored keys are read right below the join that drops those the delta lacks.
    join, below = text.split("LeftSemi")
    assert join.splitlines()[-1].strip(" :+-").startswith("BroadcastHashJoin") and "Exchange" not in below.split("FileScan")[0]
