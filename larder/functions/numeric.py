"""Exact rounding of ratios of counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_rounded_half_up(numerator, denominator, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places, from the exact fraction.

    Both inputs are non-negative integers. Integer arithmetic avoids the double
    rounding of ``round(a / b, 2)``: ``floor((2 * 10^s * a + b) / (2 * b)) / 10^s``.
    NULL when the denominator is 0 or NULL.
    """
    a = _col(numerator).cast("long")
    b = _col(denominator).cast("long")
    unit = 10 ** scale
    q = F.floor((F.lit(2 * unit) * a + b) / (F.lit(2) * b))
    return F.when(b > 0, q.cast("double") / F.lit(float(unit)))


def mean_rounded_half_up(total, count, scale: int = 2) -> Column:
    """Mean of non-negative integers from their sum and count, rounded half up."""
    return ratio_rounded_half_up(total, count, scale)
