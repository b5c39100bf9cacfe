"""CSV imports and the CSV-to-topic replay of order items."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelake.operators.coercion import coerce_with_defaults
from tradelake.operators.profiles import column_profiles
from tradelake.plans.jobs import full_load
from tradelake.plans.lake import Lake
from tradelake.schemas import ORDER_ITEM_COLUMNS, SELLERS_SCHEMA
from tradelake.sinks.topic import KafkaTopic, TopicFolder, as_messages, topic_publish
from tradelake.sources.files import csv_scan, csv_text_scan, parquet_scan


def import_order_item_csv(spark: SparkSession, path: str) -> DataFrame:
    """Order items from CSV: every field read as text by header name, then typed with the producer's defaults."""
    return coerce_with_defaults(csv_text_scan(spark, path))


def import_sellers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sellers from CSV with their declared types: phones stay text with their leading zeros."""
    return csv_scan(spark, path, SELLERS_SCHEMA)


def replay_order_items(spark: SparkSession, path: str, target: KafkaTopic | TopicFolder) -> DataFrame:
    """Publish each CSV row as one unkeyed JSON message, typed as the consumer expects.

    Messages already on the topic stay.  Returns all its messages (``key``, ``value``) when the
    target is a topic folder, and those sent for a Kafka topic.
    """
    messages = as_messages(import_order_item_csv(spark, path), list(ORDER_ITEM_COLUMNS))
    topic_publish(messages, target)
    return spark.read.parquet(target.path) if isinstance(target, TopicFolder) else messages


def full_load_from_csv(spark: SparkSession, exports: Mapping[str, tuple[str, T.StructType]], lake: Lake) -> DataFrame:
    """Load CSV exports (path and schema of each entity) into typed bronze folders, replacing earlier ones, and profile every column.

    Text comes in as written, but for empty text, which is null.  A value or header that does not fit the schema fails the load.
    """
    full_load(spark, {entity: csv_scan(spark, path, schema, strict=True) for entity, (path, schema) in exports.items()}, lake)
    return column_profiles({entity: parquet_scan(spark, lake.bronze(entity)) for entity in exports})
