import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from stored_tables import tables
from tradelake.plans.lake import Lake
from tradelake.plans.reports import daily_sales
from tradelake.schemas import ORDER_ITEM_FIELDS, TOPIC_SCHEMA
from tradelake.sinks.topic import TopicFolder
from tradelake.sources.files import landing_scan
from tradelake.streaming.decode import decode_order_items
from tradelake.streaming.ingest import ingest_order_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_a_timed_run_over_several_batches_equals_a_bounded_one(spark, scratch):
    messages = spark.read.parquet(f"{tables('odd')}/item_messages.parquet")
    messages.repartition(4).write.parquet(f"{scratch}/topic")
    lake, source = Lake(f"{scratch}/lake"), TopicFolder(f"{scratch}/topic")
    timed = {"processingTime": "1 second"}
    query = ingest_order_stream(spark, source, lake.landing(), lake.checkpoint("i"), timed, max_files_per_trigger=1)
    try:
        query.processAllAvailable()
        batches = query.lastProgress["batchId"]
    finally:
        query.stop()
    assert batches >= 3
    assert _same(landing_scan(spark, lake.landing()), decode_order_items(messages))


def _in_several_files(spark, scratch):
    """A folder of source tables whose messages, made up for the test, lie in several files, and those messages."""
    sample = {T.LongType(): 7, T.IntegerType(): 2, T.DoubleType(): 1.5, T.StringType(): "x", T.BooleanType(): True}
    item = {name: sample[kind] for name, kind in ORDER_ITEM_FIELDS}
    values = [json.dumps(item | {"order_item_id": i % 25, "line_total": i / 4, "order_date": f"2024-01-{i % 9 + 1:02d}"}).encode() for i in range(40)]
    sent = dt.datetime(2024, 1, 10)
    rows = [(None, v, "order_items", i % 2, i, sent + dt.timedelta(minutes=i), 0) for i, v in enumerate([*values, b"{", None])]
    messages = spark.createDataFrame(rows, TOPIC_SCHEMA)
    messages.repartition(3).write.parquet(f"{scratch}/item_messages.parquet")
    return scratch, messages
