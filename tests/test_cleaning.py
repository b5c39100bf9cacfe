import datetime as dt

from pyspark.sql import functions as F

from stored_tables import tables
from tradelake.operators.cleaning import (
    check_table,
    clean_customers,
    clean_order_items,
    clean_products,
    clean_sellers,
    clean_user_accounts,
)
from tradelake.operators.relational import dedupe_by_key, drop_incomplete, filter_valid_email, union_by_name
from tradelake.operators.incremental import merge_by_key

def test_load_check_counts_products_without_a_key(spark):
    products = spark.read.parquet(f"{tables('odd')}/products.parquet")
    row = check_table(products.drop("stock"), "products", ["product_id", "stock"], "product_id").first()
    ids = [r[0] for r in products.select("product_id").collect()]
    assert (row["missing_columns"], row["rows"], row["null_keys"]) == (["stock"], len(ids), ids.count(None))


def test_orders_without_a_voucher_are_incomplete(spark):
    orders = spark.read.parquet(f"{tables('odd')}/order_headers.parquet")
    vouchers = [r[0] for r in orders.select("voucher_code").collect()]
    assert drop_incomplete(orders, ["voucher_code"]).count() == len(vouchers) - vouchers.count(None) < len(vouchers)


def test_one_seller_row_stays_per_id(spark):
    sellers = spark.read.parquet(f"{tables('odd')}/sellers.parquet").filter("seller_id is not null")
    kept = [r["seller_id"] for r in dedupe_by_key(sellers, ["seller_id"]).collect()]
    everything = [r["seller_id"] for r in sellers.collect()]
    assert sorted(kept) == sorted(set(everything)) and len(kept) < len(everything)


def test_accounts_keep_only_addresses_with_an_at_sign(spark):
    accounts = spark.read.parquet(f"{tables('odd')}/user_accounts.parquet")
    expected = sorted(r["user_id"] for r in accounts.collect() if "@" in (r["email"] or ""))
    assert sorted(r["user_id"] for r in filter_valid_email(accounts).collect()) == expected


def test_clean_user_accounts(spark):
    # Made-up accounts for the test: padded, upper-case, tab-wrapped and malformed addresses.
    df = spark.createDataFrame(
        [
            ("1", "  Alice  ", "  ALICE@X.TEST ", dt.datetime(2025, 1, 1), "active"),
            ("2", None, "bob@x.test", dt.datetime(2025, 1, 2), "active"),
            ("3", "Cy", "\tcy@x.test", dt.datetime(2025, 1, 3), "locked"),
            ("4", "Di", "di.x.test", dt.datetime(2025, 1, 4), "active"),
            ("5", "Ed", None, dt.datetime(2025, 1, 5), "active"),
        ],
        "user_id string, name string, email string, signup_ts timestamp, status string",
    )
    out = {r["user_id"]: (r["name"], r["email"]) for r in clean_user_accounts(df).collect()}
    assert out == {"1": ("Alice", "alice@x.test"), "2": (None, "bob@x.test"), "3": ("Cy", "\tcy@x.test")}


def test_a_product_feed_replaces_prices_and_adds_products(spark):
    columns = "product_id string, price double, stock int"
    stored = spark.createDataFrame([("P1", 9.5, 4), ("P2", 20.0, 0)], columns)
    feed = spark.createDataFrame([("P2", 18.0, 7), ("P3", 3.25, 1)], columns)
    merged = sorted(map(tuple, merge_by_key(stored, feed, ["product_id"]).collect()))
    assert merged == [("P1", 9.5, 4), ("P2", 18.0, 7), ("P3", 3.25, 1)]
    assert union_by_name(stored, feed.select("stock", "price", "product_id")).filter("product_id = 'P2'").count() == 2


def test_clean_order_items_rules(spark):
    # Made-up dirty items: null order, repeated ids (0 included), null ids and odd dates.
    rows = [
        (1, 10, "2025-01-01", "2025-01-02", "2025-01-03 10:00:00", True, 1.0, " "),
        (1, 10, "2025-01-01", "2025-01-02", "2025-01-03 10:00:00", True, 1.0, " "),
        (2, None, "2025-01-01", "", "", False, None, "C1"),
        (0, 11, "2025/01/05", "", None, False, None, ""),
        (0, 12, "", "", None, False, None, "C2"),
        (None, 13, None, "x", None, None, None, "C3"),
        (None, 14, "2024-02-29", "2024-02-30", None, None, None, "C4"),
    ]
    df = spark.createDataFrame(
        rows,
        "order_item_id long, order_id long, order_date string, estimated_delivery_start string, "
        "estimated_delivery_end string, is_campaign boolean, product_campaign_id double, customer_id string",
    )
    out = clean_order_items(df)
    assert "is_campaign" not in out.columns and "product_campaign_id" not in out.columns
    got = out.collect()
    assert sorted((r["order_item_id"] is None, r["order_item_id"] or 0) for r in got) == [(False, 0), (False, 1), (True, 0)]
    one = [r for r in got if r["order_item_id"] == 1][0]
    assert (one["order_date"], one["estimated_delivery_end"], one["customer_id"]) == (
        dt.date(2025, 1, 1),
        dt.date(2025, 1, 3),
        " ",
    )
    zero = [r for r in got if r["order_item_id"] == 0][0]
    assert zero["order_date"] is None


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cleaning_laws_on_dirty_tables(spark):
    folder = tables("odd")
    cases = [
        (clean_customers, "customers", "customer_id"),
        (clean_order_items, "order_items", "order_item_id"),
        (clean_products, "products", "product_id"),
        (clean_sellers, "sellers", "seller_id"),
    ]
    for clean, name, key in cases:
        raw = spark.read.parquet(f"{folder}/{name}.parquet")
        once = clean(raw)
        required = "order_id" if name == "order_items" else key
        kept = raw.filter(F.col(required).isNotNull())
        expected = kept.select(key).distinct().count()
        assert once.count() == expected
        assert once.select(key).distinct().count() == expected
        assert _same(clean(once), once)
        assert _same(clean(raw.repartition(7)), once)


def test_clean_customers_keeps_city_text(spark):
    df = spark.createDataFrame(
        [("C1", "Krungmai ", "P", "01/02/1990", None), ("C2", "KRUNGMAI", "P", "1990-02-01", "2024-01-01 10:00:00")],
        "customer_id string, city string, province string, dob string, registration_date string",
    )
    out = {r["customer_id"]: r for r in clean_customers(df).collect()}
    assert "province" not in clean_customers(df).columns
    assert out["C1"]["city"] == "Krungmai " and out["C1"]["dob"] is None
    assert out["C2"]["dob"] == dt.date(1990, 2, 1) and out["C2"]["registration_date"] == dt.date(2024, 1, 1)


def test_regroup_and_group_attribute(spark):
    from tradelake.operators.relational import filter_aggregate, group_attribute, regroup

    items = spark.createDataFrame(
        [("P1", 5.0), ("P1", 15.0), ("P2", 2.5), ("P3", 45.0)], "product_id string, commission double"
    )
    names = group_attribute(
        spark.createDataFrame([("P1", "Lamp"), ("P2", "Lamp"), ("P3", "Desk")], "product_id string, product_name string"),
        ["product_id"],
        "product_name",
    )
    out = regroup(items.join(names, "product_id"), ["product_id"], "product_name", {"total": F.sum("commission")})
    assert sorted(tuple(r) for r in out.collect()) == [("Desk", 45.0), ("Lamp", 22.5)]
    assert [r[0] for r in filter_aggregate(out, F.col("total") > 30).collect()] == ["Desk"]


def test_overall_average_and_conditional_share(spark):
    from tradelake.operators.relational import conditional_share, with_overall_average

    df = spark.createDataFrame([("a", 1, "R"), ("a", 3, "C"), ("b", 2, "R")], "k string, q long, s string")
    avg = {r["k"]: r["mean_q"] for r in with_overall_average(df, "q", "mean_q").collect()}
    assert avg == {"a": 2.0, "b": 2.0}
    share = dict(tuple(r) for r in conditional_share(df, ["k"], "q", F.col("s") == "R").collect())
    assert share == {"a": 25.0, "b": 100.0}


def test_small_relational_helpers(spark):
    from tradelake.operators.relational import drop_columns, flatten_struct, join_chain, project, require_keys

    items = spark.createDataFrame([(1, "P1"), (2, None), (3, "P9")], "order_item_id long, product_id string")
    products = spark.createDataFrame([("P1", "S1")], "product_id string, seller_id string")
    sellers = spark.createDataFrame([("S1", "North")], "seller_id string, shop_name string")
    chained = join_chain(items, [(products, "product_id"), (sellers, "seller_id")])
    assert [tuple(r) for r in chained.select("order_item_id", "shop_name").collect()] == [(1, "North")]
    assert require_keys(items, ["product_id"]).count() == 2
    assert drop_columns(items, ["product_id", "not_there"]).columns == ["order_item_id"]
    assert project(items, "order_item_id", doubled=F.col("order_item_id") * 2).columns == ["order_item_id", "doubled"]
    nested = items.select(F.struct("order_item_id", "product_id").alias("payload"))
    assert flatten_struct(nested, "payload").columns == ["order_item_id", "product_id"]
