"""Exact half-even rounding of ratios, as column expressions.

Reports publish shares, scores and means rounded half-even ("banker's
rounding") at a fixed number of decimals.  Rounding a floating quotient can
land on the wrong side of a tie (28.125 is exact, 2.675 is not), so the
quotient is rounded in integer arithmetic instead: for ``num / den`` at ``k``
decimals, divide ``num * 10**k`` by ``den`` with a remainder and round the
integer result half to even.  The expression is built as one SQL text, so it
costs a single call to construct and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_spark_sql(num: str, den: str, digits: int, empty: str = "0.0") -> str:
    """Spark SQL text of ``num / den`` rounded half-even at ``digits`` decimals.

    ``num`` and ``den`` are SQL expressions with integer values; without a
    positive ``den`` the result is ``empty``.  Negative quotients round
    symmetrically, as Python's ``round`` does.
    """
    scale = 10 ** digits
    n = f"(CAST(({num}) AS BIGINT) * {scale})"
    d = f"CAST(({den}) AS BIGINT)"
    a = f"abs({n})"
    q = f"({a} div {d})"
    r = f"({a} % {d})"
    mag = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN {n} < 0 THEN -{mag} ELSE {mag} END)"
    return f"(CASE WHEN {d} > 0 THEN CAST({signed} AS DOUBLE) / {float(scale)} ELSE {empty} END)"


def ratio_half_even(num: str, den: str, digits: int, empty: float | None = 0.0) -> Column:
    """``num / den`` rounded half-even to ``digits`` decimals, as a double column.

    ``num`` and ``den`` are SQL expressions over integer-valued columns.
    """
    fill = "CAST(NULL AS DOUBLE)" if empty is None else repr(float(empty))
    return F.expr(half_even_spark_sql(num, den, digits, fill))


def pct_half_even(part: str, whole: str, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half-even; 0 when ``whole`` is 0."""
    return ratio_half_even(f"100 * ({part})", whole, digits, 0.0)


def half_even_sql(num: str, den: str, digits: int, empty: str = "0.0") -> str:
    """SQL text of ``ratio_half_even`` for reference queries (integer arithmetic, DuckDB)."""
    scale = 10 ** digits
    a = f"abs(CAST(({num}) AS HUGEINT) * {scale})"
    d = f"CAST(({den}) AS HUGEINT)"
    q = f"({a} // {d})"
    r = f"({a} % {d})"
    mag = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(sign(CAST(({num}) AS HUGEINT)) * {mag} AS DOUBLE) / {float(scale)} "
            f"ELSE {empty} END)")
