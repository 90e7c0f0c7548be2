"""Learned models and the forecast, judged on held-out rows and simple baselines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll.plans.forecast import trend_forecast, with_passed_share


def test_trend_forecast_on_a_straight_line(spark):
    rows = [(date(2017, m, 1), D(1000 + 100 * m)) for m in range(1, 13)]
    monthly = spark.createDataFrame(rows, "month date, revenue decimal(18,2)")
    out = trend_forecast(monthly, damping=1.0).orderBy("month").collect()
    assert [r.month for r in out] == [date(2018, 1, 1), date(2018, 2, 1), date(2018, 3, 1)]
    assert [r.forecast_revenue for r in out] == [D("2300.00"), D("2400.00"), D("2500.00")]
    assert all(r.lower == r.forecast_revenue == r.upper for r in out)
    damped = trend_forecast(monthly).orderBy("month").collect()
    assert [r.forecast_revenue for r in damped] == [D("2250.00"), D("2275.00"), D("2287.50")]


def test_open_month_counts_by_the_days_passed(spark):
    rows = [(date(2017, m, 1), D(1000 + 100 * m)) for m in range(1, 12)] + [(date(2017, 12, 1), D(1100))]
    monthly = spark.createDataFrame(rows, "month date, revenue decimal(18,2)")
    half = monthly.withColumn("passed", F.when(F.col("month") == "2017-12-01", 0.5).otherwise(1.0))
    assert trend_forecast(half, damping=1.0).orderBy("month").first().forecast_revenue == D("2300.00")
    daily = spark.createDataFrame([(date(2017, 11, 30),), (date(2017, 12, 10),)], "order_date date")
    passed = {r.month: r.passed for r in with_passed_share(monthly, daily).collect()}
    assert abs(passed.pop(date(2017, 12, 1)) - 10 / 31) < 1e-9 and set(passed.values()) == {1.0}


def test_forecast_follows_a_lasting_fall(spark):
    rows = [(date(2017, m, 1), D(1000)) for m in range(1, 13)] + [(date(2018, m, 1), D(400)) for m in range(1, 7)]
    out = trend_forecast(spark.createDataFrame(rows, "month date, revenue decimal(18,2)")).collect()
    assert len(out) == 3 and all(250 < r.forecast_revenue < 450 and r.fitted_months == 18 for r in out)


def test_forecast_never_falls_below_zero(spark):
    rows = [(date(2017, n, 1), D(max(10, 9000 - 1200 * n))) for n in range(1, 10)]
    out = trend_forecast(spark.createDataFrame(rows, "month date, revenue decimal(18,2)"), damping=1.0).collect()
    assert len(out) == 3 and all(0 <= r.lower <= r.forecast_revenue <= r.upper for r in out)
    assert min(r.forecast_revenue for r in out) == 0 < max(r.upper for r in out)


def test_forecast_of_short_series(spark):
    schema = "month date, revenue decimal(18,2)"
    assert trend_forecast(spark.createDataFrame([(None, D(5)), (date(2018, 1, 1), None)], schema)).count() == 0
    one = trend_forecast(spark.createDataFrame([(date(2018, 1, 1), D(70))], schema)).collect()
    assert [(r.forecast_revenue, r.lower) for r in one] == [(D("70.00"), None)] * 3


def test_forecast_beats_last_value_over_all_starting_months(spark, sf001):
    from tillroll.plans.sales import sales_monthly_job

    rows = sales_monthly_job(spark, sf001).where(F.col("month").isNotNull()).select("month", "revenue").orderBy("month").collect()
    model_err = naive_err = 0.0
    for cut in range(6, len(rows) - 2):
        known = spark.createDataFrame(rows[:cut], "month date, revenue decimal(18,2)").coalesce(1)
        forecast = {r.month: r.forecast_revenue for r in trend_forecast(known).collect()}
        for actual in rows[cut : cut + 3]:
            model_err += abs(float(forecast[actual.month] - actual.revenue))
            naive_err += abs(float(rows[cut - 1].revenue - actual.revenue))
    assert model_err < naive_err
