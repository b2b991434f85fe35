"""Exact rounding of ratios, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_ratio(numerator, denominator, digits: int = 0) -> Column:
    """``numerator / denominator`` rounded to ``digits`` places, halves away from zero.

    Both operands are whole numbers (bigint or decimal) and the denominator is positive.
    The quotient is formed with exact decimals of up to 38 digits, so a true half is never
    missed because of a binary fraction and large sums do not overflow. Returns a double;
    NULL when either input is NULL or the denominator is not positive.
    """
    num = _col(numerator).cast("decimal(35,0)")
    den = _col(denominator).cast("decimal(30,0)")
    scale = 10 ** digits
    doubled = F.abs(num) * F.lit(2 * scale) + den
    step = F.when(den > 0, den * F.lit(2))
    magnitude = ((doubled - doubled % step) / step).cast("double") / F.lit(float(scale))
    return F.when(num < 0, -magnitude).otherwise(magnitude)


def scaled_units(decimal_value, scale: int = 12) -> Column:
    """A decimal with at most ``scale`` places as an exact whole count (a decimal) of 10**-scale units."""
    return (_col(decimal_value) * F.lit(10 ** scale)).cast("decimal(30,0)")
