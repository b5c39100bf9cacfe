import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stored_tables import tables
from tradelake.operators.coercion import coerce_with_defaults
from tradelake.operators.profiles import column_profiles
from tradelake.plans.lake import Lake
from tradelake.sources.csv_jobs import full_load_from_csv, import_sellers_csv, replay_order_items
from tradelake.sinks.topic import TopicFolder
from tradelake.sources.files import csv_scan, csv_text_scan, read_table
from tradelake.streaming.decode import decode_order_items


def test_producer_defaults(spark):
    text = spark.createDataFrame(
        [("7", "", "P1", "2", "x", "1", "", "2025-01-01"), ("", "3", "", "", "1.5", "0", "5", "")],
        "order_item_id string, order_id string, product_id string, quantity string, line_total string, "
        "is_campaign string, customer_id string, order_date string",
    )
    rows = coerce_with_defaults(text).collect()
    a, b = rows
    assert (a["order_item_id"], a["order_id"], a["quantity"], a["line_total"], a["is_campaign"]) == (7, 0, 2, None, True)
    assert a["shipping_fee_item"] == 0.0 and a["item_status"] == "" and a["customer_id"] == ""
    assert (b["order_item_id"], b["product_id"], b["line_total"], b["is_campaign"], b["order_date"]) == (0, "", 1.5, False, "")


def test_sellers_csv_round_trip(spark, scratch):
    sellers = read_table(spark, tables("odd"), "sellers")
    sellers.write.option("header", True).csv(f"{scratch}/sellers_csv")
    back = import_sellers_csv(spark, f"{scratch}/sellers_csv")
    assert back.schema == sellers.schema
    assert back.exceptAll(sellers).count() == 0 and sellers.exceptAll(back).count() == 0


def test_replay_round_trips_through_decoding(spark, scratch):
    text = spark.createDataFrame(
        [("1", "10", "P1", "2", "19.5", "0", "C1", "2025-01-02"), ("2", "", "", "", "", "1", "", "")],
        "order_item_id string, order_id string, product_id string, quantity string, line_total string, "
        "is_campaign string, customer_id string, order_date string",
    )
    text.write.option("header", True).csv(f"{scratch}/items_csv")
    published = replay_order_items(spark, f"{scratch}/items_csv", TopicFolder(f"{scratch}/topic"))
    assert published.filter(F.col("key").isNotNull()).count() == 0
    decoded = {r["order_item_id"]: r for r in decode_order_items(published).collect()}
    assert decoded[1]["line_total"] == 19.5 and decoded[1]["is_campaign"] is False
    assert str(decoded[1]["order_date"]) == "2025-01-02"
    assert decoded[2]["order_id"] == 0 and decoded[2]["product_id"] == "" and decoded[2]["is_campaign"] is True
    assert decoded[2]["order_date"] is None


def test_a_second_replay_keeps_the_first(spark, scratch):
    spark.createDataFrame([("1", "10")], "order_item_id string, order_id string").write.option("header", True).csv(f"{scratch}/items_csv")
    target = TopicFolder(f"{scratch}/topic")
    assert [replay_order_items(spark, f"{scratch}/items_csv", target).count() for _ in range(2)] == [1, 2]


def test_quotes_commas_and_outer_spaces_are_read_as_written(spark, scratch):
    # Made-up shop names in standard CSV quoting.
    lines = ["shop_name,city", '"ACME ""Best"", Shop"," Rome "', "  plain ,x"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{scratch}/shops")
    expected = [('ACME "Best", Shop', " Rome "), ("  plain ", "x")]
    assert [tuple(r) for r in csv_text_scan(spark, f"{scratch}/shops").collect()] == expected
    assert [tuple(r) for r in csv_scan(spark, f"{scratch}/shops", "shop_name string, city string").collect()] == expected


def test_exports_come_in_as_written(spark, scratch):
    # Made-up products whose texts hold everything that CSV has to quote.
    schema = "product_id string, product_name string, price double, created_at timestamp, day date"
    moment, day = dt.datetime(2025, 1, 2, 3, 4, 5, 678901), dt.date(2024, 2, 29)
    rows = [
        ("007", 'a "b", c', 0.1, moment, day), ("8", "two\nlines", 1e-7, None, None), ("9", "three\r\n\nlines ", None, moment, day),
        (None, "  outer spaces ", 1.0, None, day), ("007", "ชื่อสินค้า", 1.0, moment, None), ("", None, 1.0, moment, None), ("10", "back\\slash", 2.0, None, None),
    ]
    products = spark.createDataFrame(rows, schema)
    writer = products.write.option("header", True).option("escape", '"').option("emptyValue", "").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/csv")
    lake = Lake(f"{scratch}/lake")
    profile = full_load_from_csv(spark, {"products": (f"{scratch}/csv", products.schema)}, lake)
    expected = products.replace("", None, ["product_id"])
    loaded = spark.read.parquet(lake.bronze("products"))
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    counts = {r.column_name: (r.data_type, r.rows, r.nulls, r.distinct_values) for r in profile.collect()}
    assert counts == {
        "product_id": ("string", 7, 2, 4), "product_name": ("string", 7, 1, 6), "price": ("double", 7, 1, 4),
        "created_at": ("timestamp", 7, 3, 1), "day": ("date", 7, 4, 1),
    }


def test_damaged_exports_fail_the_load(spark, scratch):
    schema = T.StructType().add("id", "integer").add("name", "string")
    for name, lines in {"value": "id,name\nx,a", "header": "name,id\na,1"}.items():
        spark.createDataFrame([(lines,)], "value string").coalesce(1).write.text(f"{scratch}/{name}")
        with pytest.raises(Exception, match="(?i)malformed|header"):
            full_load_from_csv(spark, {"shops": (f"{scratch}/{name}", schema)}, Lake(f"{scratch}/lake"))


def test_profile_of_an_empty_table(spark):
    found = column_profiles({"none": spark.createDataFrame([], "a int"), "one": spark.createDataFrame([(None,)], "a int")})
    assert sorted(map(tuple, found.collect())) == [("none", "a", "int", 0, 0, 0), ("one", "a", "int", 1, 1, 0)]
