"""Landing filters on streams: drop exact repeat lines, and set aside reviews with a bad score.

Both jobs write through exactly-once sinks, so a restarted job lands no row
twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import RAW, ddl
from tillroll.streaming.io import DRAIN, BatchLog, read_landing_stream, run_to_end


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Drop rows equal in all columns to a row already seen; corrected re-sends differ and stay.

    However late a line or a repeat comes, it is treated alike.  The state
    therefore holds every distinct line; keep it on disk with the RocksDB
    state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    return lines.dropDuplicates()


def start_items_dedup(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append de-duplicated order lines from ``landing`` to the Parquet table at ``target``.

    The file sink and the checkpoint commit each batch exactly once.
    """
    lines = dedup_lines(read_landing_stream(spark, landing, "order_items", files_per_trigger))
    return (
        lines.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def items_dedup(spark: SparkSession, landing: str, folder: str, files_per_trigger: int = 4) -> DataFrame:
    """Run the line de-duplication to the end of ``landing``; return the landed table."""
    run_to_end(start_items_dedup(spark, landing, f"{folder}/lines", f"{folder}/checkpoint", files_per_trigger))
    return spark.read.schema(RAW["order_items"]).parquet(f"{folder}/lines")


# Review validation.

def score_problem(score: Column) -> Column:
    """Why a review score is unusable, or NULL when it is fine."""
    return F.when(score.isNull(), F.lit("null_score")).when((score < 1) | (score > 5), F.lit("score_out_of_range"))


def split_reviews(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid reviews, and quarantined ones with their reason; together every row exactly once."""
    with_reason = batch.withColumn("reason", score_problem(F.col("review_score")))
    valid = with_reason.where(F.col("reason").isNull()).drop("reason")
    bad = with_reason.where(F.col("reason").isNotNull()).select(
        "review_id", "order_id", "review_score", "ingested_at", "reason"
    )
    return valid, bad


QUARANTINE_SCHEMA = "review_id string, order_id string, review_score int, ingested_at timestamp_ntz, reason string"


def start_review_quarantine(
    spark: SparkSession,
    landing: str,
    folder: str,
    files_per_trigger: int = 4,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append valid reviews to ``folder/reviews`` and bad ones to ``folder/quarantine``.

    Each micro-batch is read once and split; both outputs are written per
    batch id, so a replayed batch rewrites its own slices only.
    """
    valid_log = BatchLog(spark, f"{folder}/reviews")
    bad_log = BatchLog(spark, f"{folder}/quarantine")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid, bad = split_reviews(batch)
        valid_log.write(valid, batch_id)
        bad_log.write(bad, batch_id)
        batch.unpersist()

    stream = read_landing_stream(spark, landing, "order_reviews", files_per_trigger)
    return (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or DRAIN))
        .start()
    )


def review_quarantine(spark: SparkSession, landing: str, folder: str, files_per_trigger: int = 4) -> DataFrame:
    """Run the review validation to the end of ``landing``; return the quarantined rows."""
    from pyspark.sql import types as T

    run_to_end(start_review_quarantine(spark, landing, folder, files_per_trigger))
    schema = ddl(QUARANTINE_SCHEMA)
    return BatchLog(spark, f"{folder}/quarantine").read_all(schema).drop("batch_id")


def landed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """The valid reviews landed so far."""
    return BatchLog(spark, f"{folder}/reviews").read_all(RAW["order_reviews"]).drop("batch_id")
