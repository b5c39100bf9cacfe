"""Stored source tables and their comparison with DuckDB results."""

import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of source tables: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(DATA_DIR, name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of the folder registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{tables_dir}/{f}'")
    return con


def normalized(rows) -> list:
    out = []
    for r in rows:
        out.append(
            tuple(
                None if isinstance(v, float) and math.isnan(v) else tuple(v) if isinstance(v, list) else v
                for v in r
            )
        )
    return sorted(out, key=repr)


def same_rows(df, con, sql) -> tuple[bool, int]:
    spark_rows = normalized(tuple(r) for r in df.collect())
    duck_rows = normalized(con.execute(sql).fetchall())
    return spark_rows == duck_rows, len(spark_rows)
