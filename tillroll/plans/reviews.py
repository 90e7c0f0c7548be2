"""What buyers write when they are unhappy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import count_dec, exact_share, rounded_ratio
from tillroll.plans.staging import stage_reviews
from tillroll.sources.tables import Tables

#: A letter with the letters and combining marks that follow it, of any script.
WORD = r"(\p{L}[\p{L}\p{M}]*)"
LOW_SCORES = (1, 2)


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Every word of the reviews' messages: how many reviews hold it, and how far these are unhappier than all.

    ``lift`` is the word's share of low scores divided by that of all reviews
    with a score and a message.  Case, punctuation and repetition within a
    review don't matter; accents do.
    """
    rated = reviews.where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    low = F.count_if(F.col("review_score").isin(*LOW_SCORES))
    words = F.transform(F.regexp_extract_all("review_comment_message", F.lit(WORD)), F.lower)
    per_word = rated.select("review_score", F.explode(F.array_distinct(words)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), low.alias("low_reviews")
    )
    overall = rated.agg(F.count(F.lit(1)).alias("all_reviews"), low.alias("all_low"))
    count = lambda name: F.col(name).cast("decimal(16,0)")
    return per_word.crossJoin(F.broadcast(overall)).select(
        "word",
        "reviews",
        "low_reviews",
        rounded_ratio(count_dec("low_reviews"), count_dec("reviews"), 4).alias("low_share"),
        exact_share(count("low_reviews") * count("all_reviews"), count("reviews") * count("all_low"), 4).alias("lift"),
    )


def complaint_words_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return complaint_words(stage_reviews(Tables(spark, base_dir).order_reviews))
