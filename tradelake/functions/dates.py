"""Date typing rules.

Two rules are used across the lake:

* the **silver rule** (:func:`as_date`): text that starts with ``yyyy-MM-dd``
  naming a real calendar day, optionally followed by a space or ``T`` and any
  further text (a time part), gives that day; blank, null or any other text
  gives null.  Values that are already dates pass through and timestamps lose
  their time part.
* the **wire rule** (:func:`parse_date`): the text must be exactly
  ``yyyy-MM-dd`` naming a real day.

Both are pure JVM expressions (no UDF), so they stay inside whole-stage
code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_PREFIX = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MICROS_PER_DAY = 86_400_000_000


def is_silver_date_text(text: Column) -> Column:
    """True where ``text`` has the shape the silver rule accepts (the day may still be unreal)."""
    head = F.substring(text, 1, 10)
    tail = F.substring(text, 11, 1)
    return head.rlike(_DAY_PREFIX) & ((F.length(text) == 10) | tail.isin(" ", "T"))


def _silver_text_to_date(text: Column) -> Column:
    return F.when(is_silver_date_text(text), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def as_date(column: str | Column, data_type: T.DataType | None = None) -> Column:
    """Type a column by the silver rule.

    ``data_type`` is the column's current type; pass it when known so dates
    pass through untouched and timestamps are truncated.  Text is the default.
    """
    col = F.col(column) if isinstance(column, str) else column
    if isinstance(data_type, T.DateType):
        return col
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return col.cast("date")
    return _silver_text_to_date(col.cast("string"))


def parse_date(column: str | Column) -> Column:
    """Type text that is exactly ``yyyy-MM-dd`` naming a real day; anything else is null."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(
        (F.length(col) == 10) & col.rlike(_DAY_PREFIX), F.try_to_date(col, "yyyy-MM-dd")
    )


def utc_day(timestamp: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    col = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_of(df, column: str) -> Column:
    """Silver-rule date of ``df[column]``, using the column's actual type."""
    return as_date(column, df.schema[column].dataType)
