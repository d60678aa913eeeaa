"""Exact decimal arithmetic for averages, shares and growth rates.

Spark's decimal division keeps a limited number of fraction digits, so rounding
its quotient to cents can round twice and miss by a cent.  ``round_ratio``
rounds the exact quotient half away from zero: it takes the floor of an
approximate quotient and corrects it with an exact decimal product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are exact decimals or integers.  The result is a
    ``decimal(38, scale)``; it is null when either input is null or the
    denominator is zero.
    """
    shift = 10 ** scale
    den = F.abs(denominator)
    # units = floor(|n| * 10^s / |d| + 1/2) = floor(top / bottom)
    top = F.abs(numerator) * F.lit(2 * shift) + den
    bottom = den * F.lit(2)
    approx = F.floor(F.try_divide(top, bottom))
    # The decimal quotient is rounded, so its floor can exceed the true floor by one.
    units = F.when(approx * bottom > top, approx - F.lit(1)).otherwise(approx)
    negative = (numerator < 0) != (denominator < 0)
    signed = F.when(negative, -units).otherwise(units)
    return (signed / F.lit(shift)).cast(f"decimal(38,{scale})")


def exact_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return round_ratio(total, count, scale)


def percent_of(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero; null when ``whole`` is 0."""
    return round_ratio(part * F.lit(100), whole, scale)
