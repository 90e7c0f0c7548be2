"""Ranks and running totals over a whole table in one order, without a task that sees all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialised


def running_total(df: DataFrame, order: Sequence, value: str) -> DataFrame:
    """``df`` with ``rank`` (from 1), ``before`` and ``overall``: the sum of ``value`` over earlier rows and over all.

    ``order`` must leave no ties and ``value`` no NULLs.  Rows are dealt out
    by ranges of the order and summed within each; only the totals of the
    ranges, one row each, are summed across ranges.
    """
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialised(dealt, "ranges")
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.sum("_sum").over(everything).alias("overall"),
    )
    inside = Window.partitionBy("_range").orderBy(*order)
    within = F.coalesce(F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = ranges.select("*", F.row_number().over(inside).alias("_row"), within.alias("_within"))
    return counted.join(F.broadcast(offsets), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.col("_row")).alias("rank"),
        (F.col("_sum_before") + F.col("_within")).alias("before"),
        "overall",
    )
