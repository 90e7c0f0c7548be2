"""Data-quality assertions and schema contracts.

Each assertion returns a DataFrame of violations: no rows means the check
passes.  ``failure_count`` turns any assertion into a one-row count, and
``check_report`` evaluates a list of checks as one union of small
aggregates, so a report is a single Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(ValueError):
    """A DataFrame's columns do not match the declared contract."""


# Row-level assertions.

def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def unique_together(df: DataFrame, cols: Sequence[str], count_col: str = "n") -> DataFrame:
    """One row per combination of ``cols`` occurring more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def satisfies(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; a NULL outcome passes."""
    return df.where(~predicate)


def in_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Rows whose ``col`` lies outside ``[low, high]``; NULL passes."""
    c = F.col(col)
    return df.where((c < low) | (c > high))


# Contracts.

def _names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


def check_columns(df: DataFrame, contract: T.StructType) -> None:
    """Raise ``ContractError`` unless ``df`` has exactly the contract's columns, in order."""
    have, want = df.columns, _names(contract)
    if have != want:
        missing = [c for c in want if c not in have]
        extra = [c for c in have if c not in want]
        raise ContractError(
            f"columns {have} do not match contract {want}"
            + (f"; missing {missing}" if missing else "")
            + (f"; extra {extra}" if extra else "")
        )


def conform(df: DataFrame, contract: T.StructType, strict: bool = False) -> DataFrame:
    """Cast every column to the contract's type after checking names and order.

    With ``strict=True`` a type mismatch is an error instead of a cast.
    """
    check_columns(df, contract)
    if strict:
        wrong = [
            (f.name, df.schema[f.name].dataType.simpleString(), f.dataType.simpleString())
            for f in contract.fields
            if df.schema[f.name].dataType != f.dataType
        ]
        if wrong:
            raise ContractError(f"column types differ from contract: {wrong}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.fields])


def contract_violations(df: DataFrame, contract: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Values that the contract's types cannot hold: one row per (row, column).

    Output: the ``keys`` columns, ``column_name`` and ``value`` (the stored
    value as text).  NULL always fits.  Names and order are checked first.
    """
    check_columns(df, contract)
    misfits = []
    for f in contract.fields:
        c = F.col(f.name)
        misfit = c.isNotNull() & c.try_cast(f.dataType).isNull()
        misfits.append(F.when(misfit, F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("value"))))
    # One pass over the rows: each row yields its misfit columns, usually none.
    found = F.filter(F.array(*misfits), lambda m: m.isNotNull())
    return df.select(*keys, F.explode(found).alias("_m")).select(*keys, "_m.column_name", "_m.value")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row: how many ``orphans`` of ``child`` have a value that no row of ``parent`` has, and their ``orphan_values``.

    A NULL refers to nothing and is no orphan.  Rows are counted per value
    before the join, so a value with many rows is joined once.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    lost = values.join(parent.select(F.col(parent_column).alias("value")), "value", "left_anti")
    return lost.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans"), F.count(F.lit(1)).alias("orphan_values"))


# Reports.

@dataclass(frozen=True)
class Check:
    """One declared check of a model.

    ``kind`` is ``not_null``, ``unique``, ``unique_together``,
    ``non_negative`` or ``range``; ``column`` may list several columns
    joined by commas for ``unique_together``.
    """

    model: str
    kind: str
    column: str
    low: object = None
    high: object = None


ROW_CHECKS = ("not_null", "non_negative", "range")


def row_failures(check: Check) -> Column:
    """Count of the rows violating a row-level check, as an aggregate expression."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return F.count_if(c.isNull())
    if check.kind == "non_negative":
        return F.count_if(c < 0)
    low = check.low if isinstance(check.low, Column) else F.lit(check.low)
    high = check.high if isinstance(check.high, Column) else F.lit(check.high)
    return F.count_if((c < low) | (c > high))


def failure_count(df: DataFrame, check: Check) -> DataFrame:
    """A one-row DataFrame ``(failures)`` for ``check`` over ``df``.

    Row checks count violating rows; uniqueness checks count distinct
    repeated values (or combinations).
    """
    if check.kind in ROW_CHECKS:
        return df.agg(row_failures(check).alias("failures"))
    if check.kind == "unique":
        return unique(df, check.column).agg(F.count(F.lit(1)).alias("failures"))
    if check.kind == "unique_together":
        cols = [c.strip() for c in check.column.split(",")]
        return unique_together(df, cols).agg(F.count(F.lit(1)).alias("failures"))
    raise ValueError(f"unknown check kind {check.kind!r}")


def _report_row(check: Check, failures: Column) -> Column:
    return F.struct(
        F.lit(check.model).alias("model"),
        F.lit(check.kind).alias("check"),
        F.lit(check.column).alias("column"),
        failures.cast("bigint").alias("failures"),
    )


def check_report(models: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on the named models: ``model, check, column, failures, passed``.

    All row-level checks of one model share one scan and one aggregate
    (a column of counts per check, turned into rows); each uniqueness check
    is one grouped count.  The parts are unioned, so the report is one job.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df = models[model]
        own = [c for c in checks if c.model == model]
        row_checks = [c for c in own if c.kind in ROW_CHECKS]
        if row_checks:
            counts = df.agg(*[row_failures(c).alias(f"_c{i}") for i, c in enumerate(row_checks)])
            rows = F.array(*[_report_row(c, F.col(f"_c{i}")) for i, c in enumerate(row_checks)])
            parts.append(counts.select(F.inline(rows)))
        for c in own:
            if c.kind not in ROW_CHECKS:
                parts.append(failure_count(df, c).select(F.inline(F.array(_report_row(c, F.col("failures"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


# Reconciliation of a stored rollup with the sum of its finer grain.

def reconcile(
    coarse: DataFrame,
    fine_rolled: DataFrame,
    period: str,
    metrics: Sequence[str],
    tolerance: float = 0.001,
) -> DataFrame:
    """Periods and metrics where the stored coarse value disagrees with the rolled-up fine one.

    Both inputs have one row per ``period``.  For each period present on
    either side and each metric: ``rel_diff = |coarse - fine| / fine`` with the
    signed fine value, NULL when fine is NULL or 0.  A pair fails when
    ``rel_diff`` exceeds ``tolerance`` or exactly one side is NULL.  A zero
    or negative fine sum therefore passes against any coarse value; that
    blind spot is part of the rule.  The comparison is exact
    (``|c - f| > tol * f``), the reported ``rel_diff`` rounded to 6 places.
    """
    wide = T.DecimalType(38, 2)
    calc = T.DecimalType(21, 2)

    def longform(df: DataFrame, value: str) -> DataFrame:
        return df.select(
            F.col(period).alias(period),
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast(wide).alias(value)) for m in metrics
            ])).alias("_m"),
        ).select(period, "_m.metric", f"_m.{value}")

    left = longform(coarse, "monthly_metric")
    right = longform(fine_rolled, "daily_agg_metric")
    cond = left[period].eqNullSafe(right[period]) & (left["metric"] == right["metric"])
    joined = left.join(right, cond, "full").select(
        F.coalesce(left[period], right[period]).alias(period),
        F.coalesce(left["metric"], right["metric"]).alias("metric"),
        "monthly_metric",
        "daily_agg_metric",
    )
    m = F.col("monthly_metric").cast(calc)
    d = F.col("daily_agg_metric").cast(calc)
    gap = F.abs(m - d)
    tol = F.lit(str(tolerance)).cast("decimal(20,10)")
    exceeds = F.when(d > 0, gap > tol * d).when(d < 0, gap < tol * d).otherwise(F.lit(False))
    one_sided = F.col("monthly_metric").isNull() != F.col("daily_agg_metric").isNull()
    return joined.where(exceeds | one_sided).select(
        period,
        "metric",
        "monthly_metric",
        "daily_agg_metric",
        F.round(F.try_divide(gap, d), 6).cast("decimal(38,6)").alias("rel_diff"),
    )
