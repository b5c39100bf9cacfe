"""Publishing rows to the order-item topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.json import json_encode


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are passed through with their ``kafka.`` prefix."""

    brokers: str
    topic: str
    starting: str = "latest"
    options: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class TopicFolder:
    """A folder of Parquet files in the Kafka record layout, standing in for a topic.

    Each file holds messages (``key``, ``value``, ``topic``, ``partition``,
    ``offset``, ``timestamp``, ``timestampType``); a new file is new messages.
    ``path`` may be a pattern; ``glob`` restricts which files of the folder belong to the topic.
    """

    path: str
    glob: str | None = None


def as_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One unkeyed message per row: ``key`` null and ``value`` the row as a UTF-8 JSON object."""
    cols = columns or df.columns
    return df.select(F.lit(None).cast("binary").alias("key"), json_encode(*cols).cast("binary").alias("value"))


def topic_publish(messages: DataFrame, target: KafkaTopic | TopicFolder) -> None:
    """Send ``key``/``value`` messages to a Kafka topic, or append them to a topic folder."""
    if isinstance(target, KafkaTopic):
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.brokers)
            .option("topic", target.topic)
            .options(**{f"kafka.{k}": v for k, v in target.options})
            .save()
        )
        return
    messages.select("key", "value").write.mode("append").parquet(target.path)


def kafka_publish(df: DataFrame, brokers: str, topic: str) -> None:
    """Send each row of ``df`` to a Kafka topic as one unkeyed JSON message."""
    topic_publish(as_messages(df), KafkaTopic(brokers, topic))
