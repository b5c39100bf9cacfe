"""Remaining stock per product, kept current while order items stream in.

Each item counts at its latest version (greatest message timestamp, then partition, then offset).  The state keeps that version for every item id; a newer message takes the old version's units
back and counts its own, so a cancelled item gives its units back and a late message changes nothing.  The changes are summed per product, and every batch publishes the products it touched with
their new stock.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from tradelake.operators.incremental import MESSAGE_ORDER
from tradelake.plans.lake import Lake
from tradelake.plans.table_jobs import topic_of
from tradelake.session import run_folder
from tradelake.sinks.topic import KafkaTopic, TopicFolder
from tradelake.sources.files import read_table
from tradelake.streaming.decode import decode_order_items, decoded_messages_sql
from tradelake.streaming.ingest import Trigger, run_until_done, topic_stream

_CHANGES = "product_id string, units bigint"
# The state store that row-based state needs.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LatestVersions(StatefulProcessor):
    """Keeps the latest version of one item and emits how the sold units of products change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", "ts bigint, part int, off bigint, product_id string, units bigint")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers) -> Iterator[Row]:
        new = max(rows, key=lambda r: (r.ts, r.part, r.off))
        old = self.latest.get() if self.latest.exists() else None
        if old is not None and (new.ts, new.part, new.off) <= tuple(old[:3]):
            return
        self.latest.update((new.ts, new.part, new.off, new.product_id, new.units))
        if old is not None and old[4]:
            yield Row(product_id=old[3], units=-old[4])
        if new.units:
            yield Row(product_id=new.product_id, units=new.units)

    def close(self) -> None:
        pass


def unit_changes(decoded: DataFrame) -> DataFrame:
    """The stream of changes in sold units: ``product_id`` and ``units``, negative when an item gives them back."""
    # Python workers may not have this package installed, so the state class travels with the plan.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    sold = F.when((F.col("item_status") == "Completed") & F.col("product_id").isNotNull(), F.col("quantity")).cast("long")
    versions = decoded.filter("order_item_id is not null").select(
        "order_item_id", F.unix_micros("timestamp").alias("ts"), F.col("partition").alias("part"), F.col("offset").alias("off"),
        "product_id", F.coalesce(sold, F.lit(0)).alias("units"),
    )
    return versions.groupBy("order_item_id").transformWithState(LatestVersions(), _CHANGES, "Append", "None")


def product_stock(products: DataFrame) -> DataFrame:
    """``product_id`` and ``stock`` before the first message: the smallest among a product's rows."""
    return products.filter("product_id is not null").groupBy("product_id").agg(F.min("stock").alias("stock"))


def _published(stock: DataFrame) -> DataFrame:
    return stock.select("product_id", "stock", "units_sold", (F.col("stock") - F.col("units_sold")).alias("stock_left"))


def _state_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` and the state store that row-based state needs."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and session.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    return session


def live_stock(
    spark: SparkSession, source: KafkaTopic | TopicFolder, products: DataFrame, target: str, checkpoint: str, trigger: Trigger | None = None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Publish the stock of all ``products`` to ``target``, then again that of the products each batch of ``source`` touches.

    Every batch has a folder of its own, which it replaces when it is repeated after a failure.  Read the result with :func:`current_stock`.  Items of unknown products are ignored.
    """
    start = f"{target}/batch=-1"
    _published(product_stock(products).withColumn("units_sold", F.lit(0).cast("long"))).write.mode("overwrite").parquet(start)

    def publish(batch: DataFrame, batch_id: int) -> None:
        stock = batch.sparkSession.read.parquet(start).select("product_id", "stock")
        _published(batch.join(stock, "product_id")).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    messages = topic_stream(_state_session(spark), source, max_files_per_trigger=max_files_per_trigger)
    changes = unit_changes(decode_order_items(messages, keep=MESSAGE_ORDER))
    totals = changes.groupBy("product_id").agg(F.sum("units").alias("units_sold"))
    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def current_stock(spark: SparkSession, target: str) -> DataFrame:
    """Per product, ``stock`` before the first message, ``units_sold`` since and ``stock_left``, as last published."""
    columns = ["stock", "units_sold", "stock_left"]
    last = F.max_by(F.struct(*columns), "batch").alias("last")
    return spark.read.parquet(target).groupBy("product_id").agg(last).select("product_id", *[f"last.{c}" for c in columns])


LIVE_STOCK_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS n
    FROM ({decoded_messages_sql(MESSAGE_ORDER)}) WHERE order_item_id IS NOT NULL)
  WHERE n = 1
),
sold AS (SELECT product_id, sum(quantity) AS units FROM latest WHERE item_status = 'Completed' GROUP BY product_id),
known AS (SELECT product_id, min(stock) AS stock FROM products WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT k.product_id, stock, CAST(coalesce(units, 0) AS BIGINT) AS units_sold, CAST(stock - coalesce(units, 0) AS BIGINT) AS stock_left
FROM known k LEFT JOIN sold s ON s.product_id = k.product_id
"""


def run_live_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = Lake(run_folder(spark, "live_stock"))
    products = read_table(spark, tables_dir, "products")
    run_until_done(live_stock(spark, topic_of(tables_dir), products, lake.gold("live_stock"), lake.checkpoint("live_stock"), {"availableNow": True}))
    return current_stock(spark, lake.gold("live_stock"))
