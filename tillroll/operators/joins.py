"""Joins that stay balanced when one key carries a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default number of salt values: a hot key is spread over this many tasks.
SALTS = 16


def salted_left_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    salts: int = SALTS,
    salt_from: Sequence[str] | None = None,
) -> DataFrame:
    """``fact LEFT JOIN dim USING (key)`` with the fact side split ``salts`` ways.

    A seller or product holding a large share of all lines would otherwise
    land in one shuffle partition.  Each fact row gets a salt derived from a
    hash of its own columns (deterministic, so a retried task reproduces the
    same routing), and each dimension row is replicated once per salt value.
    Every fact row still meets every dimension row of its key exactly once,
    so the result equals the plain left join, fan-out included.  The
    dimension is only ``salts`` times larger, which is cheap for lookups.
    When the dimension is small enough the planner may still broadcast it.
    """
    if salts <= 1:
        return fact.join(dim, key, "left")
    cols = list(salt_from) if salt_from else fact.columns
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(salts)))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [key, "_salt"], "left").drop("_salt")


def left_join_split_right(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)``, written so that a hot key can be split on either side.

    Adaptive execution splits an oversized join partition only on a side
    whose rows may be replicated safely: for a left outer join that is the
    left side alone.  When one key of the *right* side holds a large share
    of its rows (one order with a huge number of lines), the plain left join
    would leave that key to one task.  Written as an inner join (both sides
    splittable) plus the left rows without a match (a left anti join, also
    splittable), padded with NULLs, the result is the same: every match once,
    every unmatched left row once, NULL keys included.
    """
    right_fields = [f for f in right.schema.fields if f.name != key]
    left_cols = [key] + [c for c in left.columns if c != key]
    matched = left.join(right, key, "inner").select(*left_cols, *[f.name for f in right_fields])
    unmatched = left.join(right.select(key), key, "left_anti").select(
        *left_cols, *[F.lit(None).cast(f.dataType).alias(f.name) for f in right_fields]
    )
    return matched.unionByName(unmatched)


def with_params(df: DataFrame, params: DataFrame) -> DataFrame:
    """Attach one parameter row to every row; no parameter row gives no rows.

    ``limit(1)`` bounds the broadcast side to a single row whatever the table holds.
    """
    return df.crossJoin(F.broadcast(params.limit(1)))
