"""Building blocks for the check SQL (DuckDB dialect) that tests compare queries with.

DuckDB divides decimals in floating point, so the check SQL divides integers (cents)
and rounds half away from zero by hand, like the Spark expressions do.
"""

from __future__ import annotations


def half_up(num: str, den: str, scale: int, sql_type: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must be integer expressions in units such that the quotient is
    already in units of ``10**-scale``.
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"(sign({n}) * sign({d}) * ((abs({n}) * 2 + abs({d})) // (abs({d}) * 2)))"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"CAST(CAST({q} AS DOUBLE) / {10 ** scale} AS {sql_type}) END)")


def cents(expr: str) -> str:
    """Integer cents of a money expression."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def money_text(expr: str) -> str:
    """``$1,234.50`` for an amount already rounded to cents; NULL stays NULL."""
    return f"('$' || format('{{:,.2f}}', CAST(({expr}) AS DOUBLE)))"
