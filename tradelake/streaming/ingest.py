"""Landing the order-item topic as Parquet with Structured Streaming.

The ingest is stateless and append-only: every message, good or bad, is
decoded (see :mod:`tradelake.streaming.decode`) and appended to the landing
folder by Spark's file sink.  The sink's commit log and the query checkpoint
together give exactly-once landing across stops and restarts; batch readers
of the landing root only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.schemas import TOPIC_SCHEMA
from tradelake.sinks.topic import KafkaTopic, TopicFolder
from tradelake.sources.widecolumn import CASSANDRA_FORMAT, cassandra_options
from tradelake.streaming.decode import decode_order_items

Trigger = dict  # e.g. {"availableNow": True} or {"processingTime": "2 seconds"}


def topic_batch(spark: SparkSession, source: KafkaTopic | TopicFolder) -> DataFrame:
    """Everything currently on the topic, as a bounded DataFrame in the Kafka record layout."""
    if isinstance(source, KafkaTopic):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .options(**{f"kafka.{k}": v for k, v in source.options})
            .load()
        )
    reader = spark.read.schema(TOPIC_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    return reader.parquet(source.path)


def _start_marks_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/start_offsets"


def _start_marks(spark: SparkSession, source: TopicFolder, checkpoint: str) -> dict[int, int]:
    """Per-partition end offsets at the ingest's first start, recorded beside its checkpoint.

    On the very first start the current end of every partition is written
    once; later starts read that record back, so a restart never goes back
    to the messages that were on the topic before the first start.  The
    record holds one row per topic partition.
    """
    path = _start_marks_path(checkpoint)
    try:
        marks = spark.read.parquet(path)
        marks.schema  # resolves the files; raises when the record does not exist yet
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        current = topic_batch(spark, source).groupBy("partition").agg(F.max("offset").alias("end_offset"))
        current.write.mode("errorifexists").parquet(path)
        marks = spark.read.parquet(path)
    return {int(r["partition"]): int(r["end_offset"]) for r in marks.collect()}


def topic_stream(
    spark: SparkSession,
    source: KafkaTopic | TopicFolder,
    starting: str = "earliest",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame in the Kafka record layout.

    ``max_offsets_per_trigger`` (Kafka) and ``max_files_per_trigger`` (topic
    folder) bound each micro-batch, so a backlog is worked off in batches of
    a size the cluster can hold.

    ``starting="latest"`` begins at the topic's end when the query has no
    checkpoint yet (Kafka's ``startingOffsets``); for a topic folder the end
    offsets at the first start are recorded beside ``checkpoint`` and only
    later messages pass.
    """
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.brokers)
            .option("subscribe", source.topic)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", "true")
            .options(**{f"kafka.{k}": v for k, v in source.options})
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source.path)
    if starting == "latest":
        if checkpoint is None:
            raise ValueError("starting at the topic's end needs the query checkpoint")
        marks = _start_marks(spark, source, checkpoint)
        if marks:
            ends = F.create_map(*[F.lit(x) for kv in sorted(marks.items()) for x in kv])
            stream = stream.filter(F.col("offset") > F.coalesce(F.element_at(ends, F.col("partition")), F.lit(-1)))
    return stream


def parquet_stream_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    partition_by: list[str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append micro-batches to a Parquet folder, resuming from ``checkpoint``."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def ingest_order_stream(
    spark: SparkSession,
    source: KafkaTopic | TopicFolder,
    landing: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    partition_by: list[str] | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land the topic as typed order-item rows, one row per message.

    With ``partition_by=["order_date"]`` the landing files are laid out one
    folder per order day (null dates in their own folder), so a read of one
    day touches only that day's files.  The default trigger runs batches
    back to back; ``{"availableNow": True}`` processes what is there and
    stops, ``{"processingTime": "2 seconds"}`` polls.
    """
    messages = topic_stream(spark, source, starting, checkpoint, max_files_per_trigger)
    return parquet_stream_sink(decode_order_items(messages), landing, checkpoint, trigger, partition_by)


def run_until_done(query: StreamingQuery) -> StreamingQuery:
    """Block until a bounded (``availableNow``) query finishes, then surface any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def cassandra_stream_sink(
    stream: DataFrame,
    keyspace: str,
    table: str,
    checkpoint: str,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Write each micro-batch of decoded items into a wide-column store table.

    Store writes are upserts by primary key, so a micro-batch replayed after
    a failure rewrites the same rows; the checkpoint makes the stream resume
    where it stopped.  The store's Spark connector must be on the classpath.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table)).mode("append").save()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def kafka_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Subscribe to one Kafka topic; with no checkpoint yet, ``latest`` sees only new messages."""
    return topic_stream(spark, KafkaTopic(brokers, topic), starting=starting)
