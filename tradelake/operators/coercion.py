"""Typing text records the way the order-item producer does.

A CSV read as text gives every field as a string.  Blank (or absent) fields
take the producer's defaults: ``0`` for ids and quantity, ``0.0`` for money,
``""`` for text and ``false`` for the campaign flag; a non-zero flag is
true.  Text that is not a number in a numeric field becomes null instead of
stopping the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelake.schemas import ORDER_ITEM_FIELDS


def _blank(col: Column) -> Column:
    return col.isNull() | (col == "")


def coerce_field(text: Column, data_type: T.DataType, fill: bool = True) -> Column:
    """One text field typed, with the producer's default for a blank when ``fill``."""
    if isinstance(data_type, T.StringType):
        return F.coalesce(text, F.lit("")) if fill else F.when(~_blank(text), text)
    if isinstance(data_type, T.BooleanType):
        number = text.try_cast("long")
        typed = F.when(number.isNotNull(), number != 0)
        default = F.lit(False)
    else:
        typed = text.try_cast(data_type)
        default = F.lit(0).cast(data_type)
    return F.when(_blank(text), default if fill else F.lit(None).cast(data_type)).otherwise(typed)


def coerce_with_defaults(
    df: DataFrame, fields: tuple[tuple[str, T.DataType], ...] = ORDER_ITEM_FIELDS, fill: bool = True
) -> DataFrame:
    """Type text columns by ``fields``; absent columns count as blank.  ``fill=False`` keeps blanks null."""
    cols = []
    for name, data_type in fields:
        text = F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")
        cols.append(coerce_field(text, data_type, fill).alias(name))
    return df.select(*cols)
