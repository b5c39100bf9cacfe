import datetime as dt

from stored_tables import duck, same_rows, tables
from tradelake.streaming.decode import DECODED_MESSAGES_SQL, bad_messages, decode_order_items, good_messages

GOOD = (
    '{"order_item_id":5000000001,"order_id":7,"product_id":"P1","quantity":2,"unit_price":10,'
    '"unit_price_after_discount":9.5,"line_total":19.0,"discount_percent":5,"commission_amount":1.52,'
    '"maintenance_amount":0.0,"shipping_fee_item":30.0,"estimated_delivery_start":"",'
    '"estimated_delivery_end":"2025-12-20 00:00:00","item_status":"Cancelled ","is_campaign":false,'
    '"product_campaign_id":0,"customer_id":"C1","order_date":"2025-12-15"}'
)

# Made-up payloads for the test, one per kind of damage a topic can carry.
PAYLOADS = [
    (0, GOOD, None),
    (1, GOOD, None),
    (2, GOOD.replace('"2025-12-15"', '""'), None),
    (3, GOOD[:120], "not_json"),
    (4, None, "null_value"),
    (5, GOOD.replace('"line_total":19.0,', ""), "missing_field"),
    (6, GOOD.replace('"customer_id"', '"extra":1,"customer_id"'), None),
    (7, GOOD.replace('"quantity":2', '"quantity":"2"'), "wrong_type"),
    (8, GOOD.replace('"2025-12-15"', '"2025/12/15"'), "bad_date"),
    (9, GOOD.replace('"product_id":"P1"', '"product_id":17'), "wrong_type"),
    (10, GOOD.replace('"quantity":2', '"quantity":3000000000'), "wrong_type"),
    (11, GOOD.replace('"item_status":"Cancelled "', '"item_status":null'), None),
    (12, "[1, 2]", "not_json"),
    (13, GOOD + " and more", "not_json"),
    (14, GOOD + GOOD, "not_json"),
    (15, GOOD + "," + GOOD, "not_json"),
    (16, GOOD.replace('"', "'"), "not_json"),
    (17, GOOD.replace('"line_total":19.0', '"line_total":NaN'), "not_json"),
    (18, GOOD.replace('"line_total":19.0', '"line_total":"NaN"'), "wrong_type"),
    (19, " " + GOOD + "\n", None),
    (20, "", "not_json"),
    (21, "null", "not_json"),
    (22, "17", "not_json"),
    (23, GOOD + "] junk", "not_json"),
    (24, GOOD + ", " + GOOD + "] x", "not_json"),
    (25, GOOD + "], [" + GOOD, "not_json"),
    (26, GOOD + "]", "not_json"),
    (27, GOOD + ', {"order_item_id":5}] x', "not_json"),
]


def messages(spark):
    rows = [(None, None if p is None else p.encode(), "orders", 0, off, dt.datetime(2025, 12, 15), 0) for off, p, _ in PAYLOADS]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_decoding_rules(spark):
    out = decode_order_items(messages(spark)).collect()
    assert len(out) == len(PAYLOADS)
    first = out[0]
    assert first["order_item_id"] == 5000000001 and first["unit_price"] == 10.0
    assert first["item_status"] == "Cancelled " and first["order_date"] == dt.date(2025, 12, 15)
    assert first["estimated_delivery_start"] == "" and first["is_campaign"] is False
    assert out[2]["order_date"] is None
    assert all(v is None for v in out[3].asDict().values())
    assert all(v is None for v in out[4].asDict().values())
    assert out[5]["line_total"] is None and out[5]["order_id"] == 7
    assert out[6].asDict() == first.asDict()
    assert out[7]["quantity"] is None and out[7]["line_total"] == 19.0
    assert out[9]["product_id"] is None
    assert out[10]["quantity"] is None
    for n in (12, 13, 14, 15, 16, 17, 20, 21, 22, 23, 24, 25, 26, 27):
        assert all(v is None for v in out[n].asDict().values()), PAYLOADS[n]
    assert out[18]["line_total"] is None and out[18]["order_id"] == 7
    assert out[19].asDict() == first.asDict()


def test_filtered_rows_are_parsed_once(spark):
    decoded = decode_order_items(messages(spark)).filter("order_date >= '2025-12-01' and order_item_id is not null")
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_quarantine_reasons(spark):
    got = {r["offset"]: r["reason"] for r in bad_messages(messages(spark)).collect()}
    assert got == {off: reason for off, _, reason in PAYLOADS if reason is not None}
    assert good_messages(messages(spark)).count() == sum(1 for *_, r in PAYLOADS if r is None)


def test_decoding_matches_duckdb(spark):
    for folder in ("sf0.01", "odd"):
        df = decode_order_items(spark.read.parquet(f"{tables(folder)}/item_messages.parquet"))
        ok, n = same_rows(df, duck(tables(folder)), DECODED_MESSAGES_SQL)
        assert ok and n > 0


def test_quarantine_matches_duckdb(spark):
    from tradelake.streaming.decode import QUARANTINE_SQL

    for folder in ("sf0.01", "odd"):
        df = bad_messages(spark.read.parquet(f"{tables(folder)}/item_messages.parquet"))
        ok, n = same_rows(df, duck(tables(folder)), QUARANTINE_SQL)
        assert ok and n > 0


def test_text_that_is_not_strict_json_gives_nulls(spark):
    # Made-up faulty payloads: single quotes, bare and quoted NaN and infinity.
    whole = ["{'order_item_id': 5}", '{"order_item_id": 5, "line_total": NaN}']
    field = ['{"order_item_id": 5, "line_total": "NaN"}', '{"order_item_id": 5, "line_total": "Infinity"}']
    messages = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(whole + field)], "offset bigint, value binary")
    rows = decode_order_items(messages, keep=("offset",)).orderBy("offset").collect()
    assert [r["line_total"] for r in rows] == [None] * 4
    assert [r["order_item_id"] for r in rows] == [None, None, 5, 5]
