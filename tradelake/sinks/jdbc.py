"""Relational-database writer over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelake.sources.jdbc import JdbcConnection


def jdbc_overwrite(df: DataFrame, conn: JdbcConnection, table: str, **extra) -> None:
    """Drop, recreate and fill a database table (credentials come from ``conn``)."""
    df.write.format("jdbc").options(**conn.options(), dbtable=table, **extra).mode("overwrite").save()
