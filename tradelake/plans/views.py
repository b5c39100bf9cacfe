"""SQL over named silver tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name each table as a session view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register the tables under short names and answer ``query`` over them."""
    register_views(tables)
    return spark.sql(query)
