"""Exact decimal arithmetic.

Money stays ``decimal(18,2)``; ratios are divided at high decimal scale and
rounded once, half away from zero, to the scale a mart declares.  Division
never raises: a zero or NULL divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
COUNT = T.DecimalType(20, 0)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c: Column | str, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` places and fix the decimal type."""
    return F.round(as_col(c), scale).cast(T.DecimalType(precision, scale))


def money(c: Column | str) -> Column:
    """A money sum narrowed back to ``decimal(18,2)`` so later divisions keep their scale."""
    return as_col(c).cast(MONEY)


def count_dec(c: Column | str) -> Column:
    """A count as an exact decimal, so that count ratios are not floating point."""
    return as_col(c).cast(COUNT)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` at Spark's full decimal scale; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(as_col(num), as_col(den))


def rounded_ratio(num: Column | str, den: Column | str, scale: int, precision: int = 18) -> Column:
    return rounded(ratio(num, den), scale, precision)


def exact_share(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` of whole, non-negative numbers, rounded half up, NULL when ``den`` is 0; exact for products of counts.

    Dividing such long decimals would round twice, as Spark cuts their quotient to a few places.
    """
    n, d = num.cast("decimal(38,0)"), F.nullif(den.cast("decimal(38,0)"), F.lit(0))
    halves = n * (2 * 10**scale) + d
    units = (halves - F.pmod(halves, 2 * d)) / (2 * d)  # divides evenly
    return (units.cast("decimal(38,0)") / F.lit(10**scale)).cast(T.DecimalType(18, scale))
