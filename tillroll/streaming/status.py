"""Current status of every order, upserted from the order stream.

An aggregation keyed by order id keeps, in Spark's state store, the newest
version (greatest arrival time) and the number of distinct versions seen.
Each micro-batch emits the orders it changed (update mode) into an upsert
log; the status table is the latest emitted row per order.  An older
version arriving late never wins, because the aggregate keeps the maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import ddl
from tillroll.streaming.io import DRAIN, BatchLog, read_landing_stream, run_to_end

STATUS_SCHEMA = ddl(
    "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
    "ingested_at timestamp_ntz, versions bigint"
)


def order_status_updates(orders: DataFrame) -> DataFrame:
    """Per order id: the newest version's status, purchase time and arrival, and the version count.

    Rows equal in order id and arrival time are copies, so versions are the
    distinct arrival times; the count is kept as a set of arrival times,
    which holds one entry per version of the order.
    """
    newest = F.max_by(F.struct("order_status", "order_purchase_timestamp", "ingested_at"), "ingested_at")
    agg = orders.groupBy("order_id").agg(
        newest.alias("_v"),
        F.collect_set("ingested_at").alias("_seen"),
    )
    return agg.select(
        "order_id",
        F.col("_v.order_status").alias("order_status"),
        F.col("_v.order_purchase_timestamp").alias("order_purchase_timestamp"),
        F.col("_v.ingested_at").alias("ingested_at"),
        F.size("_seen").cast("bigint").alias("versions"),
    )


def start_order_status(
    spark: SparkSession,
    landing: str,
    folder: str,
    files_per_trigger: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    log = BatchLog(spark, f"{folder}/status")
    updates = order_status_updates(read_landing_stream(spark, landing, "order_headers", files_per_trigger))
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def order_status_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current status table: the latest upsert of every order."""
    return BatchLog(spark, f"{folder}/status").read_latest(STATUS_SCHEMA, ["order_id"])


def order_status(spark: SparkSession, landing: str, folder: str, files_per_trigger: int = 4) -> DataFrame:
    """Run the status upserts to the end of ``landing``; return the status table."""
    run_to_end(start_order_status(spark, landing, folder, files_per_trigger))
    BatchLog(spark, f"{folder}/status").compact(STATUS_SCHEMA, ["order_id"])
    return order_status_table(spark, folder)
