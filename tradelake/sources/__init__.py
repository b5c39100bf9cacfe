"""Readers: Parquet layers, CSV files, relational databases, the catalog and a wide-column store."""

from tradelake.sources.files import csv_scan, csv_text_scan, landing_scan, parquet_scan, read_table
from tradelake.sources.jdbc import JdbcConnection, KeyRanges, jdbc_options, jdbc_scan
from tradelake.sources.catalog import catalog_scan, list_databases
from tradelake.sources.widecolumn import cassandra_scan

__all__ = [
    "JdbcConnection",
    "KeyRanges",
    "cassandra_scan",
    "catalog_scan",
    "csv_scan",
    "csv_text_scan",
    "jdbc_options",
    "jdbc_scan",
    "landing_scan",
    "list_databases",
    "parquet_scan",
    "read_table",
]
