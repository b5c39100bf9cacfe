"""Merging the small files of the landing folder while the ingest goes on.

The ingest owns its folder, so the merge leaves the files there alone.  It copies the rows of all committed files that were not merged before into a few large files, and keeps the names of the
files it read.  One switch of version makes both known: from then on readers take the merged files, and of the landing folder only what came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.sinks.versions import VersionedTables
from tradelake.sources.files import landing_scan
from tradelake.streaming.jobs import DECODED_SCHEMA


def _merged(versions: VersionedTables, kind: str) -> list[str]:
    return [folder for name, folder in sorted(versions.folders().items()) if name.startswith(kind)]


def unmerged_files(spark: SparkSession, landing: str, versions: VersionedTables) -> list[str]:
    """Committed files of the landing folder that no merge has read: a list of names, like the one Spark makes for any read of the folder."""
    committed = landing_scan(spark, landing, DECODED_SCHEMA).inputFiles()
    folders = _merged(versions, "files")
    known = {r.file for r in spark.read.parquet(*folders).collect()} if folders else set()
    return [f for f in committed if f not in known]


def _read(spark: SparkSession, landing: str, files: list[str]) -> DataFrame:
    return spark.read.schema(DECODED_SCHEMA).option("basePath", landing).parquet(*files)


def merge_landing(spark: SparkSession, landing: str, merged: str) -> int:
    """Merge the committed files that are still small into few under ``merged``; returns how many files were read.

    Files of unfinished batches are left for later.  Rows that were merged before are not copied again.
    """
    versions = VersionedTables(spark, merged)
    files = unmerged_files(spark, landing, versions)
    if not files:
        return 0
    rows, names = versions.new_folder("rows"), versions.new_folder("files")
    # Rebalancing makes files of the advisory partition size, whatever the number of small ones.
    _read(spark, landing, files).hint("rebalance").write.parquet(rows)
    spark.createDataFrame([(f,) for f in files], "file string").coalesce(1).write.parquet(names)
    number = len(versions.versions())
    versions.switch({**versions.folders(), f"rows-{number:06}": rows, f"files-{number:06}": names})
    return len(files)


def landed_rows(spark: SparkSession, landing: str, merged: str) -> DataFrame:
    """Every committed row once: from merged files where there are any, else from the landing folder."""
    versions = VersionedTables(spark, merged)
    files = unmerged_files(spark, landing, versions)
    parts = [spark.read.schema(DECODED_SCHEMA).parquet(*folders)] if (folders := _merged(versions, "rows")) else []
    if files or not parts:
        parts.append(_read(spark, landing, files) if files else landing_scan(spark, landing, DECODED_SCHEMA))
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])
