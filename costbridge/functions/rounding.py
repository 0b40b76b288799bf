"""Exact ratios rounded half away from zero.

Reports divide money by units and money by money. Spark's decimal division
rounds its quotient to a fixed scale first, so rounding that quotient again
to the report's places can round twice. Here every ratio is computed on
integers instead: both operands are scaled to whole numbers, the quotient
``N / D`` is scaled so that the wanted last digit is its units digit, and
``sign(N D) * ((2|N| + |D|) div (2|D|))`` gives the half-away-from-zero
result exactly. All of it stays inside whole-stage code generation.

Operands are SQL expressions over the input columns (a column name is the
simplest); each ratio becomes one Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
              factor: int = 1) -> str:
    """Spark SQL text of ``factor * num / den`` rounded half away from zero to
    ``places``, as ``decimal(18, places)``; null for a zero or null divisor.

    ``num_scale`` and ``den_scale`` are the decimal places the operands hold
    (2 for money, 0 for counts).
    """
    def as_int(expr: str, scale: int) -> str:
        if scale == 0:
            return f"CAST(({expr}) AS DECIMAL(38,0))"
        return f"CAST(({expr}) * {10 ** scale} AS DECIMAL(38,0))"

    n, d = as_int(num, num_scale), as_int(den, den_scale)
    shift = places + den_scale - num_scale
    if shift > 0:
        factor *= 10 ** shift
    elif shift < 0:
        d = f"CAST({d} * CAST({10 ** (-shift)} AS DECIMAL(20,0)) AS DECIMAL(38,0))"
    if factor != 1:
        n = f"CAST({n} * CAST({factor} AS DECIMAL(20,0)) AS DECIMAL(38,0))"
    q = f"((abs({n}) * 2 + abs({d})) div (abs({d}) * 2))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"{'0.' + '0' * (places - 1) + '1' if places else '1'}BD"
    value = f"CAST(CAST({signed} AS DECIMAL(18,0)) * {unit} AS DECIMAL(18,{places}))"
    return f"(CASE WHEN {d} <> 0 THEN {value} END)"


def exact_ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
                factor: int = 1) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``
    (see :func:`ratio_sql`); ``num`` and ``den`` are SQL expressions."""
    return F.expr(ratio_sql(num, den, places, num_scale, den_scale, factor))


def round_money_sql(expr: str, places: int = 2) -> str:
    """Spark SQL text rounding an exact decimal half away from zero."""
    return f"CAST(round(({expr}), {places}) AS DECIMAL(18,{places}))"


def round_money(col: str, places: int = 2) -> Column:
    """Round an exact decimal expression half away from zero (Spark's ``round`` on decimals)."""
    return F.expr(round_money_sql(col, places))


def money_cents(col: str) -> Column:
    """Money as whole cents in a long, exact for decimal(18,2)."""
    return F.expr(f"CAST(({col}) * 100 AS BIGINT)")
