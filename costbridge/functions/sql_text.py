"""Helpers that write plain SQL (DuckDB dialect) for the report definitions.

The library's SQL statements restate each report declaratively over the raw
tables ``shipments``, ``actual_costs``, ``weekly_plan`` and ``late_costs``.
They serve as an independent statement of what each Spark job returns, and
are used by the tests to check the jobs.
"""

from __future__ import annotations


def sql_ratio(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0,
              factor: int = 1) -> str:
    """``factor * num / den`` rounded half away from zero, as DECIMAL(18, places).

    Computed on HUGEINT with integer division, so no intermediate rounding
    occurs; a zero or null divisor gives NULL.
    """
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    shift = places + den_scale - num_scale
    if shift > 0:
        factor *= 10 ** shift
    elif shift < 0:
        d = f"({d} * {10 ** (-shift)})"
    if factor != 1:
        n = f"({n} * {factor})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST('1e-{places}' AS DECIMAL(18,{places}))" if places else "1"
    value = f"CAST(CAST({signed} AS DECIMAL(18,0)) * {unit} AS DECIMAL(18,{places}))"
    return f"(CASE WHEN ({d}) <> 0 THEN {value} END)"


def with_ctes(*ctes: str, body: str) -> str:
    """Join named subqueries (``name AS (...)``) and a final SELECT."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
