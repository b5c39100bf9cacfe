import datetime as dt

from pyspark.sql import functions as F

from stored_tables import duck, same_rows, tables
from tradelake.operators.incremental import (
    late_items,
    order_date_mark,
    rows_after_mark,
    rows_from_mark,
    status_changes,
    upsert_items,
)
from tradelake.operators.relational import new_records
from tradelake.plans import table_jobs as T

D = dt.date


def _case(spark):
    stored = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-01-02")], "order_item_id long, order_date string")
    incoming = spark.createDataFrame(
        [(1, D(2025, 1, 1)), (2, D(2025, 1, 2)), (3, D(2025, 1, 2)), (4, D(2025, 1, 3)), (5, D(2025, 1, 1)), (6, None)],
        "order_item_id long, order_date date",
    )
    return stored, incoming


def ids(df):
    return sorted(r["order_item_id"] for r in df.collect())


def test_mark_filters(spark):
    stored, incoming = _case(spark)
    mark = order_date_mark(stored)
    assert mark == D(2025, 1, 2)
    assert ids(rows_after_mark(incoming, mark)) == [4]
    assert ids(rows_from_mark(incoming, mark)) == [2, 3, 4]
    assert ids(rows_from_mark(incoming, mark, stored=stored, keys=["order_item_id"])) == [3, 4, 6]
    assert ids(new_records(incoming, stored, ["order_item_id"])) == [3, 4, 5, 6]


def test_mark_ignores_unreadable_dates(spark):
    stored = spark.createDataFrame([("2025/12/19",), ("2025-12-20",), ("",), (None,)], "order_date string")
    assert order_date_mark(stored) == D(2025, 12, 20)
    assert order_date_mark(stored.limit(0)) is None


def test_late_items_and_status_changes(spark):
    stored = spark.createDataFrame(
        [(1, "2025-01-05", "Completed"), (1, "2025-01-05", None), (2, "2025-01-05", "Completed")],
        "order_item_id long, order_date string, item_status string",
    )
    t = dt.datetime
    decoded = spark.createDataFrame(
        [
            (1, D(2025, 1, 5), "Refunded", t(2025, 1, 6), 0, 1),
            (1, D(2025, 1, 5), "Completed", t(2025, 1, 6), 0, 0),
            (2, D(2025, 1, 5), "Completed", t(2025, 1, 7), 1, 0),
            (3, D(2025, 1, 1), "Completed", t(2025, 1, 7), 1, 1),
            (3, D(2025, 1, 1), "Completed", t(2025, 1, 8), 1, 2),
            (None, D(2025, 1, 1), "Completed", t(2025, 1, 8), 1, 3),
        ],
        "order_item_id long, order_date date, item_status string, timestamp timestamp, partition int, offset long",
    )
    assert [tuple(r) for r in late_items(stored, decoded, order_date_mark(stored)).collect()] == [(3, D(2025, 1, 1))]
    assert [tuple(r) for r in status_changes(stored, decoded).collect()] == [(1, ["Completed"], "Refunded")]


def test_upsert_items_latest_message_wins(spark):
    stored = spark.createDataFrame(
        [(1, "Completed", "2025-01-01"), (1, "Completed", "2025-01-01"), (2, "Completed", "2025/01/02"), (None, "x", None)],
        "order_item_id long, item_status string, order_date string",
    )
    t = dt.datetime
    decoded = spark.createDataFrame(
        [
            (1, "Refunded", D(2025, 1, 1), t(2025, 1, 3), 0, 5),
            (1, "Cancelled", D(2025, 1, 1), t(2025, 1, 3), 1, 0),
            (3, "Completed", None, t(2025, 1, 2), 0, 1),
        ],
        "order_item_id long, item_status string, order_date date, timestamp timestamp, partition int, offset long",
    )
    got = {r["order_item_id"]: (r["item_status"], r["order_date"]) for r in upsert_items(stored, decoded).collect()}
    assert got == {1: ("Cancelled", D(2025, 1, 1)), 2: ("Completed", None), 3: ("Completed", None)}


def test_incremental_queries_match_duckdb(spark):
    for folder in ("sf0.01", "odd"):
        con = duck(tables(folder))
        for run, sql in (
            (T.run_order_items_high_water_mark, T.ORDER_ITEMS_HIGH_WATER_MARK_SQL),
            (T.run_items_after_mark, T.ITEMS_AFTER_MARK_SQL),
            (T.run_items_from_mark, T.ITEMS_FROM_MARK_SQL),
            (T.run_items_from_mark_new_keys, T.ITEMS_FROM_MARK_NEW_KEYS_SQL),
            (T.run_late_items_skipped_by_mark, T.LATE_ITEMS_SKIPPED_BY_MARK_SQL),
            (T.run_stream_status_changes, T.STREAM_STATUS_CHANGES_SQL),
            (T.run_new_customer_keys, T.NEW_CUSTOMER_KEYS_SQL),
        ):
            ok, n = same_rows(run(spark, tables(folder)), con, sql)
            assert ok and n > 0, run.__name__


def test_upserts_and_appends_over_tables(spark):
    folder = tables("odd")
    con = duck(folder)
    merged = T.run_upsert_customers(spark, folder)
    feed = spark.read.parquet(f"{folder}/customer_feed.parquet")
    stored = spark.read.parquet(f"{folder}/customers.parquet")
    expected_keys = stored.select("customer_id").union(feed.select("customer_id")).distinct().count()
    assert merged.count() == expected_keys
    in_feed = merged.join(feed.select("customer_id").distinct(), "customer_id", "left_semi")
    assert in_feed.exceptAll(feed).count() == 0
    appended = T.run_append_new_customers(spark, folder)
    assert sorted(r[0] for r in appended.select("customer_id").collect()) == sorted(
        r[0] for r in con.execute(T.APPEND_NEW_CUSTOMERS_KEYS_SQL).fetchall()
    )
    assert appended.exceptAll(feed).count() == 0
    items = T.run_upsert_order_items_from_stream(spark, folder)
    assert items.count() == items.select("order_item_id").distinct().count()
    assert items.filter(F.col("order_item_id").isNull()).count() == 0


def test_merging_the_same_feed_again_changes_nothing(spark):
    from tradelake.operators.incremental import merge_by_key

    folder = tables("odd")
    stored = spark.read.parquet(f"{folder}/products.parquet")
    feed = spark.read.parquet(f"{folder}/product_feed.parquet")
    once = merge_by_key(stored, feed, ["product_id"]).cache()
    twice = merge_by_key(once, feed, ["product_id"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    once.unpersist()
