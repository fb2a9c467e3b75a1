"""Rounding half away from zero, exactly.

Rates in the reports are ratios of integer counts.  Rounding the double quotient can
go the wrong way on exact ties: 201/400 is 0.5025, but its nearest double lies just
below it.  ``round_ratio`` therefore rounds the rational number itself with decimal
integer arithmetic, and only the rounded result becomes a double.  ``round_half_away``
is for values that are not ratios of integers (correlation coefficients); Spark's
``round`` rounds the double's shortest decimal form half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def round_half_away(value: Column, digits: int) -> Column:
    return F.round(value, digits)


def _floor_div(a: Column, b: Column) -> Column:
    # Both operands are non-negative integers held as decimal(38,0); subtracting the
    # remainder first makes the division exact, so the quotient loses nothing.
    return (a - a % b) / b


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places; NULL if ``den`` is 0."""
    n = num.cast(_EXACT)
    d = den.cast(_EXACT)
    scale = 10**digits
    magnitude = _floor_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("long").cast("double") / F.lit(float(scale)))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or either is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rate_difference(num1: Column, den1: Column, num2: Column, den2: Column) -> tuple[Column, Column]:
    """``num1/den1 - num2/den2`` as an exact fraction (numerator, denominator)."""
    a1, n1, a2, n2 = (c.cast(_EXACT) for c in (num1, den1, num2, den2))
    return a1 * n2 - a2 * n1, n1 * n2
