"""Derived monthly marts: KPIs, growth, year-over-year anomalies and the dashboard feed.

All of them read the monthly sales mart, which has one row per month, so
their windows run over a few dozen rows whatever the size of the facts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import count_dec, money, rounded, rounded_ratio
from tillroll.functions.timeseries import (
    clamp,
    growth,
    mean_growth,
    mean_of,
    series_window,
    with_moving_average,
)
from tillroll.operators.checks import conform
from tillroll.operators.joins import with_params
from tillroll.plans.sales import monthly_sales, sales_daily_job
from tillroll.schemas import MONTHLY_GROWTH, MONTHLY_KPIS, YOY_ANOMALIES
from tillroll.session import materialised
from tillroll.sources.tables import Tables

#: The sales dashboard shows months from 2016-01-01 to 2018-07-31, both inclusive.
DASHBOARD_START = date(2016, 1, 1)
DASHBOARD_END = date(2018, 7, 31)


def monthly_kpis(monthly: DataFrame) -> DataFrame:
    """Monthly measures, once-rounded ratios and the three-month moving average of revenue.

    Conforms to the declared contract (names, order and types).
    """
    ma = with_moving_average(monthly, "revenue", "month", 3, prefix="_ma")
    out = ma.select(
        "month",
        "orders",
        "items",
        "revenue",
        "freight",
        rounded_ratio("revenue", count_dec("orders"), 2).alias("aov"),
        rounded_ratio("revenue", count_dec("items"), 4).alias("price_per_item"),
        rounded_ratio(count_dec("items"), count_dec("orders"), 4).alias("items_per_order"),
        rounded(mean_of("_ma_sum", "_ma_n"), 2).alias("revenue_ma_3m"),
    )
    return conform(out, MONTHLY_KPIS)


def _yoy_frame(monthly: DataFrame, params: DataFrame) -> DataFrame:
    """Monthly revenue with moving-average sums, the base 12 rows back and the parameters."""
    w = series_window("month")
    ma = with_moving_average(monthly.select("month", money("revenue").alias("revenue")), "revenue", "month", 3, prefix="_ma")
    based = (
        ma.withColumn("_prev_revenue", F.lag("revenue", 1).over(w))
        .withColumn("_base_sum", F.lag("_ma_sum", 12).over(w))
        .withColumn("_base_n", F.lag("_ma_n", 12).over(w))
    )
    return with_params(based, params)


def _yoy_columns() -> dict[str, Column]:
    base = mean_of("_base_sum", "_base_n")
    raw = mean_growth(F.col("_ma_sum"), F.col("_ma_n"), F.col("_base_sum"), F.col("_base_n"))
    has_base = base.isNotNull()
    eligible = has_base & (base != 0) & (base >= F.col("min_base"))
    return {
        "base": base,
        "raw": raw,
        "capped": F.when(eligible, clamp(raw, F.col("yoy_floor"), F.col("yoy_cap"))),
        "small": has_base & (base < F.col("min_base")),
        "low": F.when(~has_base | (base < F.col("min_base")), F.lit(False)).otherwise(raw < F.col("yoy_floor")),
        "high": F.when(~has_base | (base < F.col("min_base")), F.lit(False)).otherwise(raw > F.col("yoy_cap")),
    }


def monthly_growth(monthly: DataFrame, params: DataFrame) -> DataFrame:
    """Revenue, moving average, month-over-month growth and capped year-over-year growth.

    ``yoy_ma3_pct`` compares the moving average with the one 12 rows back; it
    is NULL without an eligible base (missing, NULL, zero or under the
    minimum) and otherwise clamped to [floor, cap], the floor when the raw
    growth itself is NULL.  Sorted by month.
    """
    y = _yoy_columns()
    out = _yoy_frame(monthly, params).select(
        "month",
        "revenue",
        rounded(mean_of("_ma_sum", "_ma_n"), 2).alias("revenue_ma_3m"),
        rounded(growth(F.col("revenue"), F.col("_prev_revenue")), 4).alias("mom_pct"),
        rounded(y["capped"], 4).alias("yoy_ma3_pct"),
    )
    return conform(out, MONTHLY_GROWTH).orderBy(F.asc_nulls_last("month"))


def yoy_anomalies(monthly: DataFrame, params: DataFrame) -> DataFrame:
    """Every month with its year-over-year base, raw and capped growth and three flags.

    Flags compare unrounded values: a base equal to the minimum is eligible
    and growth equal to a bound is not flagged.  Without a base (or with a
    small one) the capping flags are false; with a NULL raw growth they are
    NULL.  Sorted by month.
    """
    y = _yoy_columns()
    out = _yoy_frame(monthly, params).select(
        "month",
        "revenue",
        rounded(mean_of("_ma_sum", "_ma_n"), 2).alias("revenue_ma_3m"),
        rounded(y["base"], 2).alias("prev12_ma3"),
        rounded(y["raw"], 4).alias("yoy_raw"),
        rounded(y["capped"], 4).alias("yoy_capped"),
        y["small"].alias("was_base_small"),
        y["low"].alias("was_capped_low"),
        y["high"].alias("was_capped_high"),
    )
    return conform(out, YOY_ANOMALIES).orderBy(F.asc_nulls_last("month"))


def growth_params(spark: SparkSession, floor: str, cap: str, min_base: str) -> DataFrame:
    """A one-row parameter table with exact decimal values (given as text)."""
    return spark.range(1).select(
        F.lit(floor).cast("decimal(18,4)").alias("yoy_floor"),
        F.lit(cap).cast("decimal(18,4)").alias("yoy_cap"),
        F.lit(min_base).cast("decimal(18,2)").alias("min_base"),
    )


def in_date_range(df: DataFrame, col: str, start: date, end: date) -> DataFrame:
    """Rows whose ``col`` lies from ``start`` to ``end``, both inclusive."""
    return df.where(F.col(col).between(F.lit(start), F.lit(end)))


def dashboard_feed(kpis: DataFrame, growth_mart: DataFrame, start: date = DASHBOARD_START, end: date = DASHBOARD_END) -> DataFrame:
    """The KPI mart with month-over-month and year-over-year growth attached, one row per month.

    The date range is applied after the windows, so the first shown month's
    growth may refer to months before the range.
    """
    joined = kpis.join(growth_mart.select("month", "mom_pct", "yoy_ma3_pct"), "month", "left")
    return in_date_range(joined, "month", start, end).select(*kpis.columns, "mom_pct", "yoy_ma3_pct")


# Jobs.

def _monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales(sales_daily_job(spark, base_dir))


def monthly_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_kpis(_monthly(spark, base_dir))


def monthly_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_growth(_monthly(spark, base_dir), Tables(spark, base_dir).yoy_params)


def yoy_anomalies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return yoy_anomalies(_monthly(spark, base_dir), Tables(spark, base_dir).yoy_params)


def dashboard_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    monthly = materialised(_monthly(spark, base_dir), "sales-monthly")  # one row per month, read twice
    params = Tables(spark, base_dir).yoy_params
    return dashboard_feed(monthly_kpis(monthly), monthly_growth(monthly, params)).orderBy("month")
