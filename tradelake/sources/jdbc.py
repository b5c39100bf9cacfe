"""Relational-database sources over JDBC.

Credentials are always supplied by the caller (for example from a secret
store or environment at deploy time); nothing here stores or logs them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Where and how to reach a database; ``properties`` holds user, password and driver."""

    url: str
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        return {"url": self.url, **self.properties}


@dataclass(frozen=True)
class KeyRanges:
    """Parallel read of a table in ``slices`` ranges of a numeric ``column``.

    Spark turns the bounds into per-slice predicates; the first slice also
    takes values below ``lower`` and nulls, the last takes values above
    ``upper``, so no row is lost or read twice whatever the bounds.
    """

    column: str
    lower: int
    upper: int
    slices: int


def jdbc_options(conn: JdbcConnection, table: str, ranges: KeyRanges | None = None, **extra) -> dict:
    """The reader options for a table, with partitioning when ``ranges`` is given."""
    opts = {**conn.options(), "dbtable": table, **extra}
    if ranges is not None:
        if ranges.slices < 1:
            raise ValueError("a partitioned read needs at least one slice")
        opts.update(
            {
                "partitionColumn": ranges.column,
                "lowerBound": str(ranges.lower),
                "upperBound": str(ranges.upper),
                "numPartitions": str(ranges.slices),
            }
        )
    return opts


def jdbc_scan(
    spark: SparkSession, conn: JdbcConnection, table: str, ranges: KeyRanges | None = None, **extra
) -> DataFrame:
    """Read a whole database table, in parallel slices of a numeric key when ``ranges`` is given."""
    return spark.read.format("jdbc").options(**jdbc_options(conn, table, ranges, **extra)).load()
