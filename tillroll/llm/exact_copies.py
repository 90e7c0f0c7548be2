"""Find documents whose texts are equal but for white space, and the one of each group that stays.

Digests shared by very many documents would all meet in one task.  So a
frequent-items sketch (Misra-Gries counters) names the most frequent
digests, one exact aggregation finds their sizes and smallest keys, and that
short list is broadcast: their rows are settled where they are.  Only the
remaining digests, none of them frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import materialised
from tillroll.sources.tables import table_path

#: Frequent digests that are settled without a shuffle.
FREQUENT = 1000
#: Counters of the sketch: a digest of over one in so many rows is never missed.
COUNTERS = 16_384

WHITE_RUN = r"[\x20\x09-\x0D]+"


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents``.

    Texts are compared after each run of white space is made one space; a
    missing text counts as empty.  Of equal texts the smallest ``doc_id``
    stays.  Rows that repeat that very ``doc_id`` all count as kept, and a
    NULL ``doc_id`` is kept only in a group without any other.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_RUN, " ")
    digests = materialised(documents.select("doc_id", F.sha2(normal, 256).alias("text_sha256")), "digests")
    frequent = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {COUNTERS})").alias("found")).select(
        F.explode("found.item").alias("text_sha256")
    )
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256")  # at most FREQUENT rows
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    settled = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    others = digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti").select(
        "text_sha256",
        "doc_id",
        F.min("doc_id").over(same).alias("keep_id"),
        F.count(F.lit(1)).over(same).alias("group_size"),
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one of its group of equal texts that stays."""
    return exact_copies(spark.read.parquet(table_path(base_dir, "documents")))
