"""Text clean-up helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(column: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(col)


def lower_text(column: str | Column) -> Column:
    """Lower-case text (used for e-mail addresses)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.lower(col)


def is_blank(column: str | Column) -> Column:
    """True for the empty string or a string of U+0020 spaces only."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(col) == ""
