"""Small relational operators shared by the cleaning rules, loads and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tradelake.functions.money import ratio_half_up

_RANK = "__rank"


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column; blank strings and 0 survive."""
    cond = reduce(lambda acc, k: acc & F.col(k).isNotNull(), keys, F.lit(True))
    return df.filter(cond)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    return df.dropna(how="any", subset=list(columns))


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove columns; names the table does not have are ignored."""
    return df.drop(*columns)


def project(df: DataFrame, *columns: str | Column, **expressions: Column) -> DataFrame:
    """Select columns and add or replace named expressions."""
    out = df.select(*columns) if columns else df
    return out.withColumns(expressions) if expressions else out


def filter_status(df: DataFrame, status: str, column: str = "item_status") -> DataFrame:
    """Rows whose status equals ``status`` exactly (case and spaces matter)."""
    return df.filter(F.col(column) == F.lit(status))


def filter_valid_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Rows whose address contains ``@``; null addresses go too."""
    return df.filter(F.col(column).contains("@"))


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote a struct column's fields to top-level columns."""
    return df.select(f"{column}.*")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Concatenate tables by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def _orderable(data_type: T.DataType) -> bool:
    return not isinstance(data_type, (T.MapType, T.VariantType))


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None, latest: bool = False
) -> DataFrame:
    """Keep one row per key; null keys count as one key.

    The survivor is fixed, not arbitrary: the row with the smallest ``prefer``
    values (the greatest with ``latest=True``), ties broken by the remaining
    columns.  Spark plans ``row_number() == 1`` with a per-key limit on each
    map task before the single shuffle, so a key held by a third of the table
    is cut to one row per task before it moves.
    """
    keys = list(keys)
    ties = [F.col(f.name) for f in df.schema.fields if f.name not in keys and _orderable(f.dataType)]
    order = [*(prefer or []), *ties]
    order = [c.desc_nulls_last() if latest else c.asc_nulls_first() for c in order]
    ranked = df.withColumn(_RANK, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.filter(F.col(_RANK) == 1).drop(_RANK)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse rows identical in every column."""
    return df.dropDuplicates()


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Attach a dimension; unmatched and null-key rows drop out."""
    return fact.join(dim, on=key, how="inner")


def join_chain(fact: DataFrame, steps: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Join a fact table through a chain of dimensions, each on its key."""
    return reduce(lambda acc, step: acc.join(step[0], on=step[1], how="inner"), steps, fact)


def new_records(incoming: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet (a null key matches nothing, so it passes).

    Only stored keys that come in as well are compared.  A small delta reaches every task that reads stored keys, which then never move; its rows are read
    twice, so store a delta that is dear to compute.
    """
    known = stored.select(*keys).join(incoming.select(*keys), on=list(keys), how="left_semi")
    return incoming.join(known, on=list(keys), how="left_anti")


def grouped_sum(df: DataFrame, keys: Sequence[str], value: Column, alias: str = "total") -> DataFrame:
    """Sum a column or expression per group; a null key is its own group."""
    return df.groupBy(*keys).agg(F.sum(value).alias(alias))


def row_count(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per group, or overall with no keys."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def distinct_count(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Exact count of distinct non-null values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias or f"distinct_{column}"))


def conditional_share(
    df: DataFrame, keys: Sequence[str], measure: str, condition: Column, alias: str = "share"
) -> DataFrame:
    """Percentage of a whole-number measure that meets a condition, half-up to 2 places."""
    part = F.sum(F.when(condition, F.col(measure)).otherwise(F.lit(0)))
    return df.groupBy(*keys).agg(ratio_half_up(part * 100, F.sum(measure)).alias(alias))


def filter_aggregate(df: DataFrame, condition: Column) -> DataFrame:
    """Filter a derived (aggregated) table on one of its measures, against a constant or another column."""
    return df.filter(condition)


def group_attribute(df: DataFrame, keys: Sequence[str], column: str, alias: str | None = None) -> DataFrame:
    """Carry a descriptive column through a grouping: the smallest value per key (a fixed choice, nulls ignored)."""
    return df.groupBy(*keys).agg(F.min(column).alias(alias or column))


def regroup(df: DataFrame, fine: Sequence[str], coarse: str, measures: dict[str, Column]) -> DataFrame:
    """Aggregate at a fine grain, then again at a coarser one (product to name, customer to city).

    ``measures`` maps output name to an aggregate over the fine rows; each is
    summed at the coarse grain.  ``coarse`` must be constant within a fine
    group (attach it with :func:`group_attribute` first).
    """
    fine_rows = df.groupBy(*fine, coarse).agg(*[agg.alias(name) for name, agg in measures.items()])
    return fine_rows.groupBy(coarse).agg(*[F.sum(name).alias(name) for name in measures])


def high_water_mark(df: DataFrame, column: Column, alias: str = "mark") -> DataFrame:
    """One row holding the maximum of ``column``; null on empty input."""
    return df.agg(F.max(column).alias(alias))


def with_overall_average(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Put the mean of ``column`` over all rows on every row.

    The mean is a scalar subquery: Spark computes the one-row aggregate as its
    own job (partial averages per partition, one small merge) and inlines the
    value, so no stage ever pulls the whole table into one partition.
    """
    mean = df.agg(F.avg(column)).scalar()
    return df.withColumn(alias, mean)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Up to ``n`` rows; with ``order_by`` the same rows every time."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
