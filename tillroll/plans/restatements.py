"""How each month's revenue changed after the fact, as late and corrected rows landed.

There are two times: the month in which an order was purchased, and the
month-end close at which a row was first known.  Instead of computing every
close from all rows known by then, each landed version adds its revenue at
the first close that knows it and takes it back at the first close that knows
a later one.  Summed up, these signed amounts are the changes of every close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.dedup import newest_version
from tillroll.plans.current import ARRIVAL, item_versions, order_versions
from tillroll.plans.sales import EXCLUDED_STATUSES
from tillroll.sources.tables import Tables

AMOUNT = "decimal(28,2)"


def first_close(landed: str) -> Column:
    """The first day of a month before which a row had landed."""
    return F.add_months(month_start(landed), 1)


def line_changes(raw_items: DataFrame) -> DataFrame:
    """``order_id, known_on, amount``: by how much an order's line total changed at a close.

    Summed over all lines before anything is joined, so an order with a huge
    number of lines is a few rows.
    """
    lines = item_versions(raw_items).withColumn("known_on", first_close(ARRIVAL))
    known = newest_version(lines, ["order_id", "order_item_id", "known_on"])
    price = F.coalesce("price", F.lit(0))
    earlier = F.lag(price).over(Window.partitionBy("order_id", "order_item_id").orderBy("known_on"))
    changes = known.select("order_id", "known_on", (price - F.coalesce(earlier, F.lit(0))).alias("amount"))
    return changes.groupBy("order_id", "known_on").agg(F.sum("amount").cast(AMOUNT).alias("amount")).where("amount != 0")


def selling_spells(raw_orders: DataFrame) -> DataFrame:
    """``order_id, month, sells_from, sells_until``: the closes at which an order's current version was a sale of that month."""
    orders = order_versions(raw_orders).withColumn("sells_from", first_close(ARRIVAL))
    known = newest_version(orders, ["order_id", "sells_from"])
    later = F.lead("sells_from").over(Window.partitionBy("order_id").orderBy("sells_from"))
    return (
        known.withColumn("sells_until", later)
        .where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*EXCLUDED_STATUSES))
        .select("order_id", month_start("order_purchase_ts").alias("month"), "sells_from", "sells_until")
    )


def revenue_restatements(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """``month, closed_on, revenue, change`` for each purchase month and each close at which its revenue changed.

    Revenue is that of current lines of current, selling orders, as known
    before ``closed_on``; missing prices count as 0.  The changes of a month
    add up to its revenue over all rows.
    """
    both = selling_spells(raw_orders).join(line_changes(raw_items), "order_id").where(
        F.col("sells_until").isNull() | (F.col("known_on") < F.col("sells_until"))
    )
    added = F.struct(F.greatest("sells_from", "known_on").alias("closed_on"), F.col("amount").alias("change"))
    taken_back = F.struct(F.col("sells_until").alias("closed_on"), (-F.col("amount")).cast(AMOUNT).alias("change"))
    signed = both.select("month", F.inline(F.array(added, taken_back))).where("closed_on IS NOT NULL")
    changes = signed.groupBy("month", "closed_on").agg(F.sum("change").cast(AMOUNT).alias("change")).where("change != 0")
    so_far = F.sum("change").over(Window.partitionBy("month").orderBy("closed_on"))
    return changes.select("month", "closed_on", so_far.cast(AMOUNT).alias("revenue"), "change")


def revenue_restatements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return revenue_restatements(t.order_headers, t.order_items)
