from stored_tables import tables
from tradelake.plans.lake import Lake
from tradelake.sinks.topic import TopicFolder
from tradelake.sources.files import landing_scan, read_table
from tradelake.streaming.compaction import landed_rows, merge_landing
from tradelake.streaming.decode import decode_order_items
from tradelake.streaming.ingest import ingest_order_stream, run_until_done


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rows_stay_the_same_during_and_after_merges(spark, scratch):
    messages = read_table(spark, tables("odd"), "item_messages").repartition(9)
    lake, source = Lake(f"{scratch}/lake"), TopicFolder(f"{scratch}/topic")
    merged = f"{lake.landing()}_merged"

    def ingest():
        run_until_done(ingest_order_stream(spark, source, lake.landing(), lake.checkpoint("i"), {"availableNow": True}, max_files_per_trigger=3))

    parts = [messages.filter(f"offset % 3 = {i}") for i in range(3)]
    parts[0].write.parquet(source.path)
    ingest()
    reader = landed_rows(spark, lake.landing(), merged)  # opened before the merge, read after it
    small = len(reader.inputFiles())
    assert merge_landing(spark, lake.landing(), merged) == small > 1
    expected = decode_order_items(parts[0])
    assert _same(reader, expected) and _same(landed_rows(spark, lake.landing(), merged), expected)
    assert len(landed_rows(spark, lake.landing(), merged).inputFiles()) < small
    assert merge_landing(spark, lake.landing(), merged) == 0

    parts[1].write.mode("append").parquet(source.path)
    ingest()
    # Files that no batch committed are never merged.
    landing_scan(spark, lake.landing()).limit(7).write.mode("append").parquet(lake.landing())
    expected = expected.union(decode_order_items(parts[1]))
    assert _same(landed_rows(spark, lake.landing(), merged), expected)
    merge_landing(spark, lake.landing(), merged)
    parts[2].write.mode("append").parquet(source.path)
    ingest()
    assert _same(landed_rows(spark, lake.landing(), merged), decode_order_items(messages))


def test_a_landing_folder_without_rows(spark, scratch):
    lake, source = Lake(scratch), TopicFolder(f"{scratch}/topic")
    read_table(spark, tables("odd"), "item_messages").limit(0).write.parquet(source.path)
    run_until_done(ingest_order_stream(spark, source, lake.landing(), lake.checkpoint("i"), {"availableNow": True}))
    merge_landing(spark, lake.landing(), f"{scratch}/merged")
    assert landed_rows(spark, lake.landing(), f"{scratch}/merged").count() == 0
