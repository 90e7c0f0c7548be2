"""Laws the models obey whatever the data: idempotence, bounds, and independence of layout and time zone."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.plans.current import current_items
from tillroll.plans.marts import growth_params, monthly_growth, yoy_anomalies
from tillroll.plans.sales import daily_sales, sale_rows_from, sales_daily_job, sales_monthly_job
from tillroll.plans.staging import latest_reviews, type_reviews
from tillroll.sources.tables import Tables


def test_latest_review_is_idempotent(spark, odd):
    once = latest_reviews(type_reviews(Tables(spark, odd).order_reviews))
    assert_same_rows(latest_reviews(once), once)


def test_current_lines_are_idempotent(spark, odd):
    once = current_items(Tables(spark, odd).order_items)
    again = current_items(once.withColumnRenamed("shipping_limit_ts", "shipping_limit_date"))
    assert_same_rows(again, once)


def test_capped_growth_stays_within_bounds(spark, sf001):
    monthly = sales_monthly_job(spark, sf001)
    for floor, cap, base in [("-1", "2", "100000"), ("-0.03", "0.03", "5000"), ("0", "0.1", "0")]:
        out = yoy_anomalies(monthly, growth_params(spark, floor, cap, base))
        bad = out.where((F.col("yoy_capped") < D(floor)) | (F.col("yoy_capped") > D(cap)))
        assert bad.count() == 0
        growth = monthly_growth(monthly, growth_params(spark, floor, cap, base))
        assert growth.where((F.col("yoy_ma3_pct") < D(floor)) | (F.col("yoy_ma3_pct") > D(cap))).count() == 0


def test_tight_parameters_fire_every_flag(spark, sf001):
    out = yoy_anomalies(sales_monthly_job(spark, sf001), growth_params(spark, "-0.03", "0.03", "5000.00"))
    flags = out.agg(*[F.max(c).alias(c) for c in ("was_base_small", "was_capped_low", "was_capped_high")]).first()
    assert all(flags)


def test_result_does_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = t.replace(
        order_headers=t.order_headers.repartition(13),
        order_items=t.order_items.repartition(3, "seller_id"),
        customers=t.customers.coalesce(1),
    )
    assert_same_rows(daily_sales(sale_rows_from(shuffled)), sales_daily_job(spark, sf001))


def test_result_does_not_depend_on_session_time_zone(spark, sf001):
    base = sales_daily_job(spark, sf001).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = sales_daily_job(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(tuple, base), key=str) == sorted(map(tuple, shifted), key=str)
