"""Joins against a side whose size is only known once it has been computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each; tens of MB at most.
SMALL = 500_000


def broadcast_if_small(stored: DataFrame, rows: int = SMALL) -> DataFrame:
    """``stored``, a table of short rows, marked for broadcast if it has at most ``rows``; larger ones are shuffled."""
    return F.broadcast(stored) if stored.count() <= rows else stored
