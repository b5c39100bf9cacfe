"""Writers: Parquet layers, catalog tables, relational databases, the topic and a wide-column store."""

from tradelake.sinks.files import parquet_append_nonempty, parquet_overwrite, stage_and_append
from tradelake.sinks.jdbc import jdbc_overwrite
from tradelake.sinks.topic import kafka_publish, topic_publish

__all__ = [
    "jdbc_overwrite",
    "kafka_publish",
    "parquet_append_nonempty",
    "parquet_overwrite",
    "stage_and_append",
    "topic_publish",
]
