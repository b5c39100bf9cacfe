"""Wide-column store source (Apache Cassandra through its Spark connector).

The connector jar must be on the cluster's classpath; the reader only names
its data source and options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(keyspace: str, table: str, **extra) -> dict:
    return {"keyspace": keyspace, "table": table, **extra}


def cassandra_scan(spark: SparkSession, keyspace: str, table: str, **extra) -> DataFrame:
    """Read a whole store table; the connector splits it by token range across executors."""
    return spark.read.format(CASSANDRA_FORMAT).options(**cassandra_options(keyspace, table, **extra)).load()
