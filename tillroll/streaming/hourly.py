"""Orders per purchase hour from the order stream, with late rows dropped.

A row is late when it lands more than the allowed lateness after its
purchase; late rows are dropped before counting.  Counting state is keyed by
purchase hour and order id, and a watermark on purchase time releases state
of hours that no on-time row can reach any more.  Each micro-batch emits its
changed (hour, order) counts into an upsert log; the hourly table rolls the
latest counts up per hour, so an order counts once per hour however many of
its rows arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import hours_after
from tillroll.schemas import ddl
from tillroll.streaming.daily_sales import arrival_micros
from tillroll.streaming.io import DRAIN, BatchLog, read_landing_stream, run_to_end

LATENESS_HOURS = 48

COUNTS_SCHEMA = ddl(
    "window_start timestamp_ntz, event_window timestamp, order_id string, order_rows bigint"
)


def on_time(orders: DataFrame, hours: int = LATENESS_HOURS) -> DataFrame:
    """Rows with a purchase time that landed at most ``hours`` after it."""
    ts = F.col("order_purchase_timestamp")
    return orders.where(ts.isNotNull() & ~hours_after("ingested_at", ts, hours))


def hourly_order_counts(orders: DataFrame, hours: int = LATENESS_HOURS) -> DataFrame:
    """Rows per (purchase hour, order id) among on-time rows, with state released by a watermark.

    ``window_start`` is the zoneless purchase hour; ``event_window`` is that
    hour, or the hour of arrival if that was earlier, read as UTC.  The
    watermark tracks it, so that neither a change of the clocks in the
    session's zone nor a purchase time in the far future moves it.

    Rows arrive in arrival order, so an on-time row's purchase time is never
    older than the newest arrival seen minus ``hours``: the watermark never
    drops an on-time row.
    """
    known_by = F.least("order_purchase_timestamp", "ingested_at")
    kept = on_time(orders, hours).withColumn("_event", F.timestamp_micros(arrival_micros(known_by)))
    return (
        kept.withWatermark("_event", f"{hours} hours")
        .groupBy(
            F.window("_event", "1 hour").alias("_w"),
            F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("window_start"),
            "order_id",
        )
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .select("window_start", F.col("_w.start").alias("event_window"), "order_id", "order_rows")
    )


def hourly_totals(counts: DataFrame) -> DataFrame:
    """Per purchase hour: distinct orders and rows."""
    return counts.groupBy("window_start").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("order_rows").cast("bigint").alias("order_rows"),
    )


def start_hourly_orders(
    spark: SparkSession,
    landing: str,
    folder: str,
    files_per_trigger: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    log = BatchLog(spark, f"{folder}/counts")
    counts = hourly_order_counts(read_landing_stream(spark, landing, "order_headers", files_per_trigger))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: log.write(df, batch_id))
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def hourly_orders(spark: SparkSession, landing: str, folder: str, files_per_trigger: int = 4) -> DataFrame:
    """Run the hourly counts to the end of ``landing``; return one row per purchase hour."""
    run_to_end(start_hourly_orders(spark, landing, folder, files_per_trigger))
    log = BatchLog(spark, f"{folder}/counts")
    keys = ["window_start", "event_window", "order_id"]
    log.compact(COUNTS_SCHEMA, keys)
    latest = log.read_latest(COUNTS_SCHEMA, keys)
    return hourly_totals(latest)
