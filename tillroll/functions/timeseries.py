"""Row-based time-series windows: moving averages and period-over-period growth.

Windows count rows, not calendar periods: a missing month is skipped over,
never filled.  Each function takes an optional ``by`` list of series keys, so
one call computes a global series (``by=()``, one row per period, tiny) or
one series per seller, category, ... in parallel, partitioned by those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import as_col, count_dec, money, ratio, rounded


def series_window(order: str, by: Sequence[str] = ()) -> Window:
    return Window.partitionBy(*by).orderBy(F.asc_nulls_last(order))


def with_moving_average(
    df: DataFrame,
    value: str,
    order: str,
    n: int = 3,
    by: Sequence[str] = (),
    prefix: str = "_ma",
) -> DataFrame:
    """Add ``{prefix}_sum`` and ``{prefix}_n``: sum and count of non-NULL
    ``value`` over this row and the ``n - 1`` rows before it.

    Keeping sum and count, rather than Spark's decimal average, lets callers
    divide exactly once and round once.
    """
    w = series_window(order, by).rowsBetween(-(n - 1), 0)
    return df.withColumn(f"{prefix}_sum", F.sum(value).over(w)).withColumn(
        f"{prefix}_n", F.count(value).over(w)
    )


def mean_of(sum_col: Column | str, n_col: Column | str) -> Column:
    """Exact mean from a money sum and a count; NULL when the count is 0."""
    return ratio(as_col(sum_col).cast("decimal(28,2)"), count_dec(n_col))


def moving_average(df: DataFrame, value: str, order: str, n: int = 3, by: Sequence[str] = (), out: str | None = None, scale: int = 2) -> DataFrame:
    """Mean of the non-NULL ``value`` in this row and the ``n - 1`` before it, rounded to ``scale``."""
    out = out or f"{value}_ma_{n}"
    tmp = "_mavg"
    return (
        with_moving_average(df, value, order, n, by, prefix=tmp)
        .withColumn(out, rounded(mean_of(f"{tmp}_sum", f"{tmp}_n"), scale))
        .drop(f"{tmp}_sum", f"{tmp}_n")
    )


def growth(current: Column | str, previous: Column | str) -> Column:
    """Relative change ``(current - previous) / previous``; NULL when either is NULL or previous is 0."""
    cur, prev = money(current), money(previous)
    return ratio(cur - prev, prev)


def mean_growth(cur_sum: Column, cur_n: Column, base_sum: Column, base_n: Column) -> Column:
    """Relative change between two means given as (sum, count) pairs, divided once.

    ``(cs/cn - bs/bn) / (bs/bn) = (cs*bn - bs*cn) / (cn*bs)``; NULL when the
    current mean is NULL, or the base mean is NULL or 0.
    """
    cs, bs = cur_sum.cast("decimal(20,2)"), base_sum.cast("decimal(20,2)")
    cn, bn = cur_n.cast("decimal(3,0)"), base_n.cast("decimal(3,0)")
    num = cs * bn - bs * cn
    den = cn * bs
    valid = (cn > 0) & (bn > 0)
    return F.when(valid, ratio(num, den))


def clamp(value: Column, floor: Column, cap: Column) -> Column:
    """``least(greatest(value, floor), cap)``; a NULL value yields the floor, as NULLs are skipped."""
    return F.least(F.greatest(value, floor), cap)
