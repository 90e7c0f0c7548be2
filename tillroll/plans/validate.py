"""Validation of raw order rows before staging: clean rows go on, broken rows are set aside with a reason.

The checks run in order and the first failing one names the reason:
``null_order_id``, ``null_customer_id``, ``null_purchase_time``, then
``repeated_order_id`` (the id occurs in more than one raw row, copies and
versions included).  Every input row lands in exactly one of the two
outputs, which are written in a single pass as two partitions of one
routed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import run_dir
from tillroll.sources.tables import Tables

ROUTE = "route"
QUARANTINE_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "ingested_at", "reason"]


def repeated_ids(raw: DataFrame, key: str = "order_id") -> DataFrame:
    """Ids occurring in more than one row.

    The count is aggregated map-side first, so an id holding a large share
    of the rows costs one partial count per task, not a hot partition.
    """
    return (
        raw.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key, F.lit(True).alias("_repeated"))
    )


def order_problems(raw: DataFrame) -> DataFrame:
    """Raw order rows with ``reason``: the first check each breaks, NULL for clean rows.

    Joining the repeated ids back onto every row is a left join on
    ``order_id``; adaptive execution splits a key that makes one join
    partition much larger than the rest.
    """
    flagged = raw.join(repeated_ids(raw), "order_id", "left")
    reason = (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(F.col("order_purchase_timestamp").isNull(), F.lit("null_purchase_time"))
        .when(F.col("_repeated"), F.lit("repeated_order_id"))
    )
    return flagged.select(*raw.columns, reason.alias("reason"))


def route_orders(raw: DataFrame, folder: str) -> None:
    """Write every raw row once under ``folder``: ``route=clean`` or ``route=quarantine``."""
    routed = order_problems(raw).withColumn(
        ROUTE, F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    routed.write.mode("errorifexists").partitionBy(ROUTE).parquet(folder)


def clean_orders(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The clean rows of a routed table: the staging input."""
    return spark.read.parquet(folder).where(F.col(ROUTE) == "clean").select(*columns)


def quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined rows of a routed table, with their reasons."""
    return spark.read.parquet(folder).where(F.col(ROUTE) == "quarantine").select(*QUARANTINE_COLUMNS)


def quarantine_bad_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = f"{run_dir(spark, 'quarantine_bad_orders')}/orders_routed"
    route_orders(Tables(spark, base_dir).order_headers, folder)
    return quarantined_orders(spark, folder)
