"""Catalog sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a published table back by its catalog name."""
    return spark.table(name)


def list_databases(spark: SparkSession) -> DataFrame:
    """The catalog's databases, one row each."""
    return spark.sql("SHOW DATABASES")
