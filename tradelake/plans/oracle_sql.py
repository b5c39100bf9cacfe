"""Building blocks for the DuckDB statements that restate each report for tests.

The statements run over the source tables registered as DuckDB views under
their own names.  They are deliberately written pair by pair (join first,
aggregate after) so they check the pre-aggregated Spark plans independently.
"""

from __future__ import annotations


def silver_date_sql(expr: str) -> str:
    """DuckDB form of the silver date rule for a text expression."""
    return (
        f"CASE WHEN regexp_full_match(substr({expr}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND (length({expr}) = 10 OR substr({expr}, 11, 1) IN (' ', 'T')) "
        f"THEN try_cast(substr({expr}, 1, 10) AS DATE) END"
    )


def money_sql(expr: str) -> str:
    """DuckDB form of an exact two-decimal amount."""
    return f"CAST({expr} AS DECIMAL(20,2))"


def ratio_half_up_sql(num: str, den: str, factor: int = 100) -> str:
    """DuckDB form of exact half-up rounding of ``num / den`` to 1/factor."""
    n = f"CAST(({num}) * {factor} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {factor} END"
    )
