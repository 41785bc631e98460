"""Exact ratio and percentage expressions.

Rates in the reports are rounded half up (away from zero at .5) to a fixed number
of decimals. Dividing first and rounding the quotient can round twice and land on
the wrong side of a .5 boundary, so the rounded value is computed from the integer
numerator and denominator: for n >= 0 and d > 0, n/d rounded half up to s places is
((2 * n * 10^s + d) div (2 * d)) / 10^s. Everything stays in the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integral_divide(a: Column, b: Column) -> Column:
    """SQL ``a div b``: the integral part of the quotient, as a long."""
    return F.call_function("div", a, b)


def ratio_half_up(numerator: Column | str, denominator: Column | str, scale: int, factor: int = 1) -> Column:
    """``factor * numerator / denominator`` rounded half up to ``scale`` decimals, as a double.

    Both inputs are integral. The result is NULL when either input is NULL or the
    denominator is 0. Negative quotients round away from zero at .5, like SQL ``round``.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    unit = 10**scale
    magnitude = F.lit(2) * F.abs(n) * F.lit(factor * unit) + F.abs(d)
    divisor = F.when(d != 0, F.lit(2) * F.abs(d))
    quotient = integral_divide(magnitude, divisor)
    signed = quotient * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def pct_half_up(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` rounded half up to ``scale`` decimals, as a double."""
    return ratio_half_up(numerator, denominator, scale, factor=100)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Double quotient, NULL when the denominator is 0 or either side is NULL."""
    n = _col(numerator).cast("double")
    d = _col(denominator).cast("double")
    return F.when(d != 0, n / d)
