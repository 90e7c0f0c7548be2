"""Which stored vectors can be compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for a vector with components, all of them finite numbers; false or NULL for any other."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (F.size(vector) > 0) & F.forall(vector, number)
