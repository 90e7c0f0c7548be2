"""Date and key normalisation helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numeric import as_col


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a ``date`` (NULL stays NULL)."""
    return F.trunc(as_col(c).cast("date"), "month")


def day_of(c: Column | str) -> Column:
    """Calendar day of a zoneless timestamp."""
    return as_col(c).cast("date")


def folded(c: Column | str, upper: bool = False) -> Column:
    """Text key compared regardless of case and surrounding white space."""
    stripped = F.regexp_replace(as_col(c), r"^\s+|\s+$", "")
    return F.upper(stripped) if upper else F.lower(stripped)


def hours_after(later: Column | str, earlier: Column | str, hours: int) -> Column:
    """True when ``later`` is more than ``hours`` hours after ``earlier``."""
    return as_col(later) > as_col(earlier) + F.make_dt_interval(F.lit(0), F.lit(hours))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` as a double, independent of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", as_col(earlier), as_col(later))
    return micros.cast("double") / F.lit(86_400_000_000.0)
