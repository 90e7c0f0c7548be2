"""Forecast of monthly revenue for the months after the monthly mart ends.

The monthly mart holds one row per month, so the series is tiny whatever
the size of the facts; the fit runs as DataFrame aggregates over it.

Method: a damped linear trend.  A least-squares line is fitted over every
month with revenue, each weighing ``fade`` times the month after it, so that
the forecast follows lasting changes.  Month ``h`` after the last one is
forecast as the line's value at the last month plus the slope times
``d + d^2 + ... + d^h`` (``damping`` d; 1 continues the line unchanged).  The
band is the prediction interval of the fit at that damped distance, ``z``
residual standard errors wide.

Revenue can't be negative: where a falling line would pass 0, forecast and
band stay there.

The last month may still be open.  Its revenue is then scaled up by the share
of its days that have passed, and it weighs as much less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.sales import monthly_sales, sales_daily_job
from tillroll.session import materialised

FADE = 0.6
HORIZON = 3
Z = 1.96
DAMPING = 0.5


def with_passed_share(monthly: DataFrame, daily: DataFrame) -> DataFrame:
    """``monthly`` with ``passed``: the share of the month's days up to the last day in ``daily``."""
    last = daily.agg(F.max("order_date").alias("_last"))
    open_month = F.col("month") == F.trunc("_last", "month")
    share = F.dayofmonth("_last") / F.dayofmonth(F.last_day("_last"))
    return monthly.crossJoin(last).withColumn("passed", F.when(open_month, share).otherwise(F.lit(1.0))).drop("_last")


def trend_forecast(
    monthly: DataFrame,
    fade: float = FADE,
    horizon: int = HORIZON,
    z: float = Z,
    damping: float = DAMPING,
) -> DataFrame:
    """``month, forecast_revenue, lower, upper, fitted_months`` for the ``horizon`` months after the last one.

    ``monthly`` has one row per ``month`` with its ``revenue`` and, if the last
    month may be open, ``passed``.  The band is NULL where under three months
    are known; without any there is no forecast.
    """
    known = monthly.where(F.col("month").isNotNull())
    passed = F.col("passed") if "passed" in monthly.columns else F.lit(1.0)
    # x counts calendar months back from the last one (0 = that month)
    points = (
        known.crossJoin(known.agg(F.max("month").alias("last_month")))
        .where(F.col("revenue").isNotNull())
        .select(
            "last_month",
            F.months_between("month", "last_month").alias("x"),
            (F.col("revenue").cast("double") / passed).alias("y"),
            passed.alias("passed"),
        )
        .withColumn("w", F.pow(F.lit(fade), -F.col("x")) * F.col("passed"))
    )
    mean = lambda c: F.sum(F.col("w") * c) / F.sum("w")
    centre = points.groupBy("last_month").agg(
        F.count(F.lit(1)).alias("months"),
        (F.pow(F.sum("w"), 2) / F.sum(F.col("w") * F.col("w"))).alias("n"),  # months of equal weight that tell as much
        mean(F.col("x")).alias("mx"),
        mean(F.col("y")).alias("my"),
    )
    dx, dy = F.col("x") - F.col("mx"), F.col("y") - F.col("my")
    fit = points.join(centre, "last_month").groupBy("last_month", "months", "n", "mx", "my").agg(
        mean(dx * dx).alias("vx"), mean(dy * dy).alias("vy"), mean(dx * dy).alias("cxy")
    )
    several = F.col("months") > 1
    slope = F.when(several, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    left = F.greatest(F.col("vy") - slope * F.col("cxy"), F.lit(0.0))
    error = F.when(F.col("n") > 2, F.sqrt(left * F.col("n") / (F.col("n") - 2)))
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    h = F.col("step").cast("double")
    x = h if damping == 1 else F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), h)) / F.lit(1.0 - damping)
    point = F.col("my") + slope * (x - F.col("mx"))
    spread = F.lit(z) * error * F.sqrt(1 + (1 + F.pow(x - F.col("mx"), 2) / F.col("vx")) / F.col("n"))
    money = lambda c: F.round(F.when(c < 0, 0.0).otherwise(c), 2).cast("decimal(18,2)")
    return steps.select(
        F.add_months("last_month", F.col("step")).alias("month"),
        money(point).alias("forecast_revenue"),
        money(point - spread).alias("lower"),
        money(point + spread).alias("upper"),
        F.col("months").cast("int").alias("fitted_months"),
    )


def revenue_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of the three months after the last one with sales."""
    daily = materialised(sales_daily_job(spark, base_dir), "daily-sales")
    return trend_forecast(with_passed_share(monthly_sales(daily), daily)).orderBy("month")
