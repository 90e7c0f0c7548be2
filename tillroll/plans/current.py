"""Current versions of re-sent rows, and merges of landed batches into current-state tables.

Landing tables receive new versions of orders, lines and reviews.  The
current version of a key is its row with the greatest ``ingested_at``;
exact repeats count once.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import newest_version
from tillroll.plans.staging import item_columns, order_columns, review_columns
from tillroll.session import run_dir
from tillroll.sources.merged import MergedTable
from tillroll.sources.storage import TableStore
from tillroll.sources.tables import Tables

ARRIVAL = "ingested_at"


def order_versions(raw: DataFrame) -> DataFrame:
    """Staged order columns plus ``ingested_at``, every landed row kept."""
    return raw.select(*order_columns(), F.col(ARRIVAL).cast("timestamp_ntz"))


def item_versions(raw: DataFrame) -> DataFrame:
    """Staged line columns plus ``ingested_at``, every landed row kept."""
    return raw.select(*item_columns(), F.col(ARRIVAL).cast("timestamp_ntz"))


def review_versions(raw: DataFrame) -> DataFrame:
    """Typed review columns plus ``ingested_at``, every landed row kept."""
    return raw.select(*review_columns(), F.col(ARRIVAL).cast("timestamp_ntz"))


def current_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order id: its latest landed version."""
    return newest_version(order_versions(raw_orders), ["order_id"])


def current_items(raw_items: DataFrame) -> DataFrame:
    """One row per (order id, line number): its latest landed version.  Idempotent."""
    return newest_version(item_versions(raw_items), ["order_id", "order_item_id"])


def landed_months(versions: DataFrame) -> list[date | None]:
    """First day of each calendar month in which rows landed, oldest first; None for rows without that time.

    Only the distinct months reach the driver (a few per year of data).
    """
    month = F.trunc(F.col(ARRIVAL).cast("date"), "month")
    return [r.month for r in versions.select(month.alias("month")).distinct().orderBy("month").collect()]


def landed_in(versions: DataFrame, month: date | None) -> DataFrame:
    """The rows of one of ``landed_months``, by plain bounds that reach the scan."""
    if month is None:
        return versions.where(F.col(ARRIVAL).isNull())
    start = F.lit(month).cast("timestamp_ntz")
    return versions.where((F.col(ARRIVAL) >= start) & (F.col(ARRIVAL) < F.add_months(F.lit(month), 1).cast("timestamp_ntz")))


def upsert_in_batches(table: MergedTable, versions: DataFrame, watched: str) -> DataFrame:
    """Merge landed rows into a stored table month by month, as they arrived; returns the table, as one whole copy."""
    for month in landed_months(versions) or [None]:
        table.apply(landed_in(versions, month), watched)
    return table.compact()


def order_table(store: TableStore) -> MergedTable:
    """The stored current-order table."""
    return MergedTable(store, "orders", ["order_id"])


def apply_order_batch(store: TableStore, raw_orders: DataFrame) -> DataFrame:
    """Merge newly landed order rows into the stored order table.

    Returns ``order_id, change, status_before, status_after`` for every order in the batch.
    """
    changes = order_table(store).apply(order_versions(raw_orders), "order_status")
    return changes.select("order_id", "change", F.col("before").alias("status_before"), F.col("order_status").alias("status_after"))


# Jobs.

def items_current_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_items(Tables(spark, base_dir).order_items)


def orders_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = order_versions(Tables(spark, base_dir).order_headers)
    return upsert_in_batches(order_table(TableStore(spark, run_dir(spark, "orders_upsert"))), versions, "order_status")


def reviews_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    versions = review_versions(Tables(spark, base_dir).order_reviews)
    table = MergedTable(TableStore(spark, run_dir(spark, "reviews_upsert")), "reviews", ["review_id", "order_id"])
    return upsert_in_batches(table, versions, "review_score")
