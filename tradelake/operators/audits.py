"""Data-quality audits over bronze tables.

Each audit is one or two aggregations over the tables it inspects and
returns a small report; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.dates import date_of
from tradelake.functions.text import is_blank
from tradelake.operators.cleaning import check_table


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-null keys found in two or more rows: copies (rows) and versions (distinct rows).

    Exact copies are first collapsed with a count (map-side combined), then
    the distinct versions of each key are counted.  Only keys and row digests
    are shuffled; the digest covers which columns are null, as the hash skips nulls.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    digest = F.xxhash64(*df.columns, nulls).alias("__digest")
    versions = df.filter(F.col(key).isNotNull()).groupBy(key, digest).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("copies") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            F.col("copies").cast("long"),
            F.col("versions").cast("long"),
        )
    )


def duplicate_key_audit(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Duplicate keys of several tables, given as ``{table: (df, key)}``."""
    return reduce(DataFrame.unionByName, [duplicate_keys(df, name, key) for name, (df, key) in tables.items()])


def orphan_items(items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Items whose product or customer is missing from its dimension (a null id is always missing).

    The dimensions are reduced to their distinct ids before the two left
    joins, so each join probes one row per id.
    """
    known_products = products.select("product_id").distinct().withColumn("__p", F.lit(True))
    known_customers = customers.select("customer_id").distinct().withColumn("__c", F.lit(True))
    flagged = (
        items.select("order_item_id", "product_id", "customer_id")
        .join(known_products, "product_id", "left")
        .join(known_customers, "customer_id", "left")
        .select(
            "order_item_id",
            "product_id",
            "customer_id",
            F.col("__p").isNull().alias("missing_product"),
            F.col("__c").isNull().alias("missing_customer"),
        )
    )
    return flagged.filter(F.col("missing_product") | F.col("missing_customer"))


def unparseable_dates(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Per date column: rows, nulls, blanks and other texts the silver date rule turns into null.

    All columns are counted in a single pass over the table.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        blank = col.isNotNull() & is_blank(col.cast("string"))
        invalid = col.isNotNull() & ~blank & date_of(df, c).isNull()
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(blank).alias(f"{c}__blank"),
            F.count_if(invalid).alias(f"{c}__invalid"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("__total"), *aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("__total").cast("long").alias("total"),
            F.col(f"{c}__nulls").cast("long").alias("nulls"),
            F.col(f"{c}__blank").cast("long").alias("blank"),
            F.col(f"{c}__invalid").cast("long").alias("invalid"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def load_row_check(tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]], keys: Mapping[str, str]) -> DataFrame:
    """One row per table: required columns that are missing, rows, and rows lacking their key."""
    return reduce(
        DataFrame.unionByName,
        [check_table(df, name, required[name], keys[name]) for name, df in tables.items()],
    )
