"""Exact money arithmetic.

Amounts are stored as doubles with two decimals.  Summing doubles depends on
row order, so every total is computed over ``decimal`` values (the amount as
written) and only converted back to ``double`` for output.  Rounding is
half-up (away from zero) at two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def exact_money(column: str | Column) -> Column:
    """A money amount as an exact two-decimal value."""
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(MONEY)


def round_money(column: str | Column, scale: int = 2) -> Column:
    """Half-up rounding of an exact value."""
    col = F.col(column) if isinstance(column, str) else column
    return F.round(col, scale)


def money_out(column: str | Column, scale: int = 2) -> Column:
    """Round an exact total half-up and expose it as a double."""
    return round_money(column, scale).cast("double")


def ratio_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``scale`` places, exactly.

    The numerator must be whole once scaled by ``10**scale`` (a count, or an
    exact amount with at most ``scale`` decimals); the denominator is whole.
    The quotient is formed with Spark's integral division ``div``, so no
    intermediate rounding can move a value across a rounding boundary.
    A null or zero denominator gives null.  The result is a double.
    """
    factor = 10**scale
    num = (numerator * F.lit(factor)).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(den)
    units = F.call_function("div", F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return F.when(den != 0, units * sign / F.lit(float(factor)))
