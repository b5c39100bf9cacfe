"""Parquet writers of the lake layers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a bronze, silver or gold folder.

    Never aim this at a folder the same plan reads: Spark deletes the target
    before the tasks read it.  Callers that rebuild a table from itself write
    to a new location instead.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage_and_append(df: DataFrame, staging: str, path: str) -> DataFrame:
    """Append ``df`` to ``path`` only if it has rows, and return exactly the appended rows.

    The delta is first written to its own ``staging`` folder: that fixes its
    content (later reads of ``path`` cannot change it), cuts its lineage, and
    gives the row count from the written files instead of a second run of the
    plan.  Only a non-empty delta is then appended to ``path``; an empty one
    leaves ``path`` untouched.  The returned DataFrame reads the staged rows.
    """
    df.write.mode("overwrite").parquet(staging)
    staged = df.sparkSession.read.parquet(staging)
    if not staged.isEmpty():
        staged.write.mode("append").parquet(path)
    return staged


def parquet_append_nonempty(df: DataFrame, staging: str, path: str) -> int:
    """Append a delta if it has rows; returns the number of rows appended."""
    return stage_and_append(df, staging, path).count()
