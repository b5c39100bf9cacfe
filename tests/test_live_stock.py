import datetime as dt

import pytest

from stored_tables import duck, same_rows, tables
from tradelake.sinks.topic import TopicFolder
from tradelake.sources.files import read_table
from tradelake.streaming.ingest import run_until_done
from tradelake.streaming.live_stock import LIVE_STOCK_SQL, current_stock, live_stock

FOLDER = "odd"


@pytest.mark.parametrize("files", [1, None])
def test_batch_sizes_and_a_restart_change_nothing(spark, scratch, files):
    messages, products = (read_table(spark, tables(FOLDER), n) for n in ("item_messages", "products"))
    source = TopicFolder(f"{scratch}/topic")

    def run():
        run_until_done(live_stock(spark, source, products, f"{scratch}/stock", f"{scratch}/checkpoint", {"availableNow": True}, files))

    # Later messages come first, so that older ones arrive late.
    for part in ("offset % 2 = 1", "offset % 2 = 0"):
        messages.filter(part).repartition(2).write.mode("append").parquet(source.path)
        run()
    ok, n = same_rows(current_stock(spark, f"{scratch}/stock"), duck(tables(FOLDER)), LIVE_STOCK_SQL)
    assert ok and n > 0
    changed = spark.read.parquet(f"{scratch}/stock").groupBy("batch").count().collect()
    assert len(changed) >= (5 if files else 3) and any(r.batch == -1 for r in changed)


def test_a_cancelled_item_gives_its_units_back(spark, scratch):
    # Made-up messages about one item, the last of them late.
    value = '{{"order_item_id":1,"product_id":"{}","quantity":{},"item_status":"{}"}}'
    at = dt.datetime(2025, 1, 1)
    steps = [("P", 3, "Completed", 5), ("Q", 4, "Completed", 6), ("P", 9, "Completed", 4), ("Q", 4, "Cancelled", 7)]
    products = spark.createDataFrame([("P", 10), ("P", 8), ("Q", None), (None, 1)], "product_id string, stock int")
    seen = []
    for product, quantity, status, offset in steps:
        row = [(value.format(product, quantity, status).encode(), "items", 0, offset, at)]
        spark.createDataFrame(row, "value binary, topic string, partition int, offset long, timestamp timestamp").write.mode("append").parquet(f"{scratch}/topic")
        run_until_done(live_stock(spark, TopicFolder(f"{scratch}/topic"), products, f"{scratch}/stock", f"{scratch}/checkpoint", {"availableNow": True}))
        seen.append(sorted(tuple(r) for r in current_stock(spark, f"{scratch}/stock").collect()))
    assert seen[0] == [("P", 8, 3, 5), ("Q", None, 0, None)]
    assert seen[1] == seen[2] == [("P", 8, 0, 8), ("Q", None, 4, None)]
    assert seen[3] == [("P", 8, 0, 8), ("Q", None, 0, None)]
