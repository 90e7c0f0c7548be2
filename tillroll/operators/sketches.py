"""Bounded-memory summaries: heavy hitters, distinct counts, quantiles and samples.

Distinct counts and quantiles use Spark's own mergeable sketches
(HyperLogLog++ and Greenwald-Khanna), which combine partial results map-side.
Heavy hitters use a Misra-Gries summary built per partition with pandas
``value_counts`` on Arrow batches, so each task holds at most ``k`` counters.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task code of this module is shipped by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def misra_gries(batches: Iterator[pd.DataFrame], key: str, k: int) -> Iterator[pd.DataFrame]:
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly, merged into the running summary,
    and the summary is cut back to ``k`` counters by subtracting the
    ``(k+1)``-th largest count.  Every count is an underestimate by at most
    ``n / (k + 1)`` for a partition of ``n`` rows.
    """
    summary = pd.Series(dtype="int64")
    for pdf in batches:
        counts = pdf[key].value_counts(dropna=True)
        summary = summary.add(counts, fill_value=0).astype("int64")
        if len(summary) > k:
            cut = summary.nlargest(k + 1).iloc[-1]
            summary = summary - cut
            summary = summary[summary > 0]
    yield pd.DataFrame({key: summary.index.astype(str), "count": summary.values.astype("int64")})


def heavy_hitters(df: DataFrame, key: str, support: float, error: float = 0.0005) -> DataFrame:
    """Keys holding at least ``support`` of the non-NULL rows, with approximate counts.

    Partition summaries are added up per key (a distributed aggregate over at
    most ``k`` rows per partition).  With ``k = ceil(1/error)`` each estimate
    is at most ``error * N`` below the truth, so reporting every key whose
    estimate reaches ``(support - error) * N`` finds all keys at or above
    ``support`` and none below ``support - error``.
    Output: ``key``, ``count_est``.
    """
    k = math.ceil(1.0 / error)
    rows = df.select(key).where(F.col(key).isNotNull())
    schema = f"{key} string, count bigint"
    summaries = rows.mapInPandas(lambda it: misra_gries(it, key, k), schema)
    merged = summaries.groupBy(key).agg(F.sum("count").alias("count_est"))
    total = rows.agg(F.count(F.lit(1)).alias("_n"))
    return (
        merged.crossJoin(total)
        .where(F.col("count_est") >= F.lit(support - error) * F.col("_n"))
        .select(key, "count_est")
    )


def approx_distinct(col: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct-count estimate with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str | Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles; each returned value occurs in the data and has rank
    error at most ``n / accuracy``."""
    return F.percentile_approx(col, probabilities, accuracy)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
