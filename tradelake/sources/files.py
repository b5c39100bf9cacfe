"""File-based sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake table (bronze, silver or gold) from a local path or any Hadoop URI."""
    return spark.read.parquet(path)


def landing_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Batch-read the stream's landing folder.

    Reading the sink's *root* makes Spark consult the sink's commit log
    (``_spark_metadata``), so files of failed or unfinished micro-batches are
    never read.  A ``part*`` glob would bypass that log.  Pass the landed
    ``schema`` to read a folder whose stream has not committed any file yet.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None, strict: bool = False) -> DataFrame:
    """Read CSV with a header; quoted fields may hold commas, doubled quotes and line breaks.

    With ``schema`` the declared types are used (no inference pass, and text such as phone numbers keeps its leading zeros); without it types are inferred.  A value that does not fit
    its type is null, or with ``strict`` an error, as is a header that differs from the schema.

    Since a line break may be part of a field, a file is read by one task; large exports should come in several files.
    """
    reader = _csv_reader(spark).option("encoding", "UTF-8")
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("mode", "FAILFAST" if strict else "PERMISSIVE").option("enforceSchema", not strict).csv(path)


def csv_text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV by header name with every field as text (empty fields read as null)."""
    return _csv_reader(spark).option("inferSchema", False).csv(path)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True)
