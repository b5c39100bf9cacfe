"""Exact profiles of the columns of several tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table (``entity``) and column: its type, the table's rows, the column's nulls and its distinct other values.

    All columns of all tables are counted together: every value is taken as text beside its column's name, and equal ones are counted before they move, so a value that fills most of a
    column is as cheap as any other.
    """
    spark = next(iter(tables.values())).sparkSession
    named = [(entity, f.name, f.dataType.simpleString()) for entity, table in tables.items() for f in table.schema.fields]
    columns = spark.createDataFrame(named, "entity string, column_name string, data_type string")
    values = []
    for entity, table in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
        values.append(table.select(F.lit(entity).alias("entity"), F.inline(pairs)))
    counted = reduce(DataFrame.union, values).groupBy("entity", "column_name", "value").agg(F.count("*").alias("n"))
    nulls = F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))
    found = counted.groupBy("entity", "column_name").agg(F.sum("n").alias("rows"), nulls.alias("nulls"), F.count("value").alias("distinct_values"))
    return columns.join(found, ["entity", "column_name"], "left").fillna(0, ["rows", "nulls", "distinct_values"])
