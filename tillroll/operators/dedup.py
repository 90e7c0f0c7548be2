"""Keep one row per key: the newest version, with a deterministic tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under the sort ``order``.

    ``row_number() ... = 1`` is planned with a partial ``WindowGroupLimit``
    before the shuffle, so every map task forwards at most one row per key:
    a key holding a third of the table costs one row per task, not a third of
    the table in one task.  ``order`` should end in a total tie-break so the
    result does not depend on partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def newest_version(df: DataFrame, keys: Sequence[str], version: str = "ingested_at") -> DataFrame:
    """Per key, the row with the greatest ``version``; remaining columns break ties in column order."""
    rest = [c for c in df.columns if c not in keys and c != version]
    order = [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in rest]
    return latest_per_key(df, keys, order)
