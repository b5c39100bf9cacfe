"""Laws of the jobs that have no single SQL statement: round trips, subsets and re-runs."""

import datetime as dt

from stored_tables import tables
from tradelake.operators.cleaning import clean_order_items, clean_user_accounts
from tradelake.plans import jobs
from tradelake.plans import table_jobs as T
from tradelake.plans.lake import Lake
from tradelake.plans.reports import commission_by_product, daily_sales
from tradelake.sources.files import read_table
from tradelake.streaming.decode import decode_order_items


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bronze_daily_sales_counts_each_item_once(spark):
    # Made-up bronze rows: an exact repeat, an item without an order, odd dates and a null fee.
    rows = [
        (1, 10, 100.0, 10.0, "2025-01-01"),
        (1, 10, 100.0, 10.0, "2025-01-01"),
        (2, None, 500.0, 0.0, "2025-01-01"),
        (3, 11, 50.0, None, "2025-01-01"),
        (4, 12, 20.0, 1.0, "2025/01/01"),
        (5, 13, 30.0, 2.0, ""),
        (6, 14, 40.25, 0.5, "2025-01-02 08:00:00"),
    ]
    items = spark.createDataFrame(
        rows, "order_item_id long, order_id long, line_total double, shipping_fee_item double, order_date string"
    )
    got = sorted((tuple(r) for r in daily_sales(clean_order_items(items)).collect()), key=repr)
    assert got == sorted([(dt.date(2025, 1, 1), 110.0), (None, 53.0), (dt.date(2025, 1, 2), 40.75)], key=repr)


def test_report_preview_is_a_subset(spark):
    folder = tables("sf0.001")
    preview = T.run_report_preview(spark, folder)
    report = commission_by_product(*[read_table(spark, folder, n) for n in ("order_items", "products")])
    assert preview.count() == min(10, report.count())
    assert preview.exceptAll(report).count() == 0


def test_store_extract_round_trips(spark):
    folder = tables("odd")
    users = read_table(spark, folder, "user_accounts")
    bronze = T.run_extract_user_accounts(spark, folder)
    assert bronze.schema == users.schema and _same(bronze, users)
    assert _same(T.run_silver_users_from_store(spark, folder), clean_user_accounts(users))


def test_nightly_refresh_rerun_changes_nothing(spark, scratch):
    folder = tables("sf0.001")
    lake = Lake(scratch)
    entities = ("customers", "order_items", "products", "sellers")
    jobs.full_load(spark, {e: read_table(spark, folder, e) for e in entities}, lake)
    feeds = [read_table(spark, folder, e) for e in ("customer_feed", "product_feed")]
    items = decode_order_items(read_table(spark, folder, "item_messages"))
    targets = T.report_targets(spark, lake)
    first = sorted(tuple(r) for r in jobs.nightly_refresh(spark, lake, *feeds, items, targets).collect())
    again = Lake(lake.root)
    appended = dict(tuple(r) for r in jobs.incremental_load(spark, again, *feeds, items).collect())
    assert appended == {"customers": 0, "products": 0, "order_items": 0}
    second = sorted(tuple(r) for r in jobs.nightly_refresh(spark, Lake(lake.root), *feeds, items, targets).collect())
    assert first == second
    assert [r[0] for r in first] == sorted(["below_average_sellers", "buyers_by_city", "commission_by_product", "daily_sales", "high_return_products"])
