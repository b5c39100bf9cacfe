"""tradelake: a Spark-native marketplace data lake.

Order items, customers, products and sellers arrive from a shop database, CSV
files and a message topic.  The package lands them in a raw *bronze* Parquet
layer, keeps that layer current with repeatable incremental loads, cleans it
into a deduplicated *silver* layer and publishes five *gold* reports.

Every step is a plain ``DataFrame -> DataFrame`` function or a small job that
composes them; paths and connections are always arguments.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
