"""Small hand-built cases with values worked out by hand from the rules of each model.

All rows are made up for these tests.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators.checks import ContractError, contract_violations, in_range, not_null, reconcile, satisfies, unique, unique_together
from tillroll.plans.enrich import enrich_items, enrich_orders
from tillroll.plans.marts import growth_params, monthly_growth, monthly_kpis, yoy_anomalies
from tillroll.plans.sales import daily_sales, monthly_sales, sale_rows
from tillroll.plans.staging import latest_reviews
from tillroll.schemas import SALES_MONTHLY, ddl


@pytest.fixture
def sales_case(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", datetime(2017, 1, 5, 10, 0, 0)),
            ("o2", "c1", "shipped", datetime(2017, 1, 5, 23, 59, 59)),
            ("o3", "c2", "canceled", datetime(2017, 1, 5, 12, 0, 0)),
            ("o4", "c2", "created", datetime(2017, 1, 6, 8, 0, 0)),
            ("o5", "c3", "delivered", datetime(2017, 1, 31, 23, 59, 59)),
            ("o6", "c3", None, datetime(2017, 2, 10, 9, 0, 0)),
            ("o7", "c4", "unavailable", datetime(2017, 2, 11, 9, 0, 0)),
            ("o8", "c4", "delivered", datetime(2017, 3, 1, 0, 0, 0)),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_ts timestamp_ntz",
    )
    for c in ("order_approved_ts", "order_delivered_carrier_ts", "order_delivered_customer_ts"):
        orders = orders.withColumn(c, F.lit(None).cast("timestamp_ntz"))
    orders = orders.withColumn("order_estimated_delivery_date", F.lit(None).cast("date"))
    items = spark.createDataFrame(
        [
            ("o1", 1, "100.00", "10.00"), ("o1", 2, "50.00", "5.00"), ("o2", 1, "30.01", "3.00"),
            ("o3", 1, "999.00", "9.00"), ("o5", 1, "20.01", "2.00"), ("o6", 1, "500.00", "5.00"),
            ("o7", 1, "70.00", "7.00"), ("o8", 1, "200.00", "0.00"), ("o8", 2, "100.00", "0.00"),
            ("o99", 1, "40.00", "4.00"),
        ],
        "order_id string, order_item_id int, price string, freight_value string",
    ).select(
        "order_id", "order_item_id", F.lit("p").alias("product_id"), F.lit("s").alias("seller_id"),
        F.col("price").cast("decimal(18,2)").alias("price"), F.col("freight_value").cast("decimal(18,2)").alias("freight_value"),
    )
    customers = spark.createDataFrame([], "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    products = spark.createDataFrame([], "product_id string, product_category_name string")
    sellers = spark.createDataFrame([], "seller_id string, seller_city string, seller_state string")
    rows = sale_rows(enrich_orders(orders, customers), enrich_items(items, products, sellers))
    return daily_sales(rows)


def test_daily_sales(sales_case):
    assert_same_rows(sales_case, [
        (date(2017, 1, 5), 2, 3, D("180.01"), D("18.00"), D("90.005")),
        (date(2017, 1, 6), 1, 0, None, None, None),
        (date(2017, 1, 31), 1, 1, D("20.01"), D("2.00"), D("20.01")),
        (date(2017, 3, 1), 1, 2, D("300.00"), D("0.00"), D("300.00")),
    ])
    assert [r[0] for r in sales_case.collect()] == sorted(r[0] for r in sales_case.collect())


def test_monthly_kpis_and_growth(spark, sales_case):
    monthly = monthly_sales(sales_case)
    kpis = monthly_kpis(monthly)
    assert kpis.schema == ddl(
        "month date, orders bigint, items bigint, revenue decimal(18,2), freight decimal(18,2), aov decimal(18,2), "
        "price_per_item decimal(18,4), items_per_order decimal(18,4), revenue_ma_3m decimal(18,2)"
    )
    assert_same_rows(kpis, [
        (date(2017, 1, 1), 4, 4, D("200.02"), D("20.00"), D("50.01"), D("50.0050"), D("1.0000"), D("200.02")),
        (date(2017, 3, 1), 1, 2, D("300.00"), D("0.00"), D("300.00"), D("150.0000"), D("2.0000"), D("250.01")),
    ])
    growth = monthly_growth(monthly, growth_params(spark, "-1", "2", "100000"))
    assert [(r.month, r.mom_pct) for r in growth.collect()] == [(date(2017, 1, 1), None), (date(2017, 3, 1), D("0.4999"))]


def _monthly_series(spark, values):
    rows = [(date(2017 + i // 12, i % 12 + 1, 1), None if v is None else D(v)) for i, v in enumerate(values)]
    base = spark.createDataFrame(rows, "month date, revenue decimal(18,2)")
    return base.select("month", F.lit(1).cast("bigint").alias("orders"), F.lit(1).cast("bigint").alias("items"), "revenue",
                       F.lit(0).cast("decimal(18,2)").alias("freight"))


def test_yoy_flags_and_capping(spark):
    revenue_2017 = ["50000", "150000", "100000", "350000", "300000", "100000", "200000", "200000", "200000", "200000", "300000", "300000"]
    revenue_2018 = ["300000", "300000", "600000", None, None, None, "0", "-30000"]
    monthly = _monthly_series(spark, revenue_2017 + revenue_2018)
    params = growth_params(spark, "-1", "2", "100000")
    got = {r.month: r for r in yoy_anomalies(monthly, params).collect()}
    want = [
        (date(2018, 1, 1), "300000.00", "50000.00", "5.0000", None, True, False, False),
        (date(2018, 2, 1), "300000.00", "100000.00", "2.0000", "2.0000", False, False, False),
        (date(2018, 3, 1), "400000.00", "100000.00", "3.0000", "2.0000", False, False, True),
        (date(2018, 4, 1), "450000.00", "200000.00", "1.2500", "1.2500", False, False, False),
        (date(2018, 5, 1), "600000.00", "250000.00", "1.4000", "1.4000", False, False, False),
        (date(2018, 6, 1), None, "250000.00", None, "-1.0000", False, None, None),
        (date(2018, 7, 1), "0.00", "200000.00", "-1.0000", "-1.0000", False, False, False),
        (date(2018, 8, 1), "-15000.00", "166666.67", "-1.0900", "-1.0000", False, True, False),
    ]
    dec = lambda v: None if v is None else D(v)
    for month, ma, base, raw, capped, small, low, high in want:
        r = got[month]
        assert (r.revenue_ma_3m, r.prev12_ma3, r.yoy_raw, r.yoy_capped) == (dec(ma), dec(base), dec(raw), dec(capped)), month
        assert (r.was_base_small, r.was_capped_low, r.was_capped_high) == (small, low, high), month
    for month in [date(2017, m, 1) for m in range(1, 13)]:
        r = got[month]
        assert (r.prev12_ma3, r.yoy_raw, r.yoy_capped) == (None, None, None)
        assert (r.was_base_small, r.was_capped_low, r.was_capped_high) == (False, False, False)
    growth = {r.month: r for r in monthly_growth(monthly, params).collect()}
    assert all(growth[m].yoy_ma3_pct == got[m].yoy_capped for m in got)
    assert growth[date(2018, 3, 1)].mom_pct == D("1.0000")


def test_no_parameter_row_gives_no_rows(spark):
    monthly = _monthly_series(spark, ["100", "200"])
    empty = growth_params(spark, "-1", "2", "100000").limit(0)
    assert yoy_anomalies(monthly, empty).count() == 0
    assert monthly_growth(monthly, empty).count() == 0


def test_latest_review(spark):
    rows = [
        ("r1", "o1", datetime(2017, 1, 10), datetime(2017, 1, 11)),
        ("r1", "o2", datetime(2017, 1, 10), datetime(2017, 1, 12)),
        ("r2", "o3", datetime(2017, 1, 20), None),
        ("r2", "o4", datetime(2017, 1, 10), datetime(2017, 1, 15)),
        ("r3", "o5", None, None),
        ("r3", "o6", datetime(2017, 2, 1), datetime(2017, 2, 2)),
        ("r4", "o7", datetime(2017, 3, 1), datetime(2017, 3, 2)),
        ("r4", "o8", datetime(2017, 3, 1), datetime(2017, 3, 2)),
    ]
    typed = spark.createDataFrame(rows, "review_id string, order_id string, review_creation_ts timestamp_ntz, review_answer_ts timestamp_ntz")
    typed = typed.select(
        "review_id", "order_id", F.lit(5).alias("review_score"), F.lit(None).cast("string").alias("review_comment_title"),
        F.lit(None).cast("string").alias("review_comment_message"), "review_creation_ts", "review_answer_ts",
    )
    kept = latest_reviews(typed)
    assert sorted((r.review_id, r.order_id) for r in kept.collect()) == [("r1", "o2"), ("r2", "o3"), ("r3", "o5"), ("r4", "o7")]
    assert_same_rows(latest_reviews(kept), kept)


def test_reconciliation_rules(spark):
    cases = [
        (1, "10000", "10000"), (2, "10001", "10000"), (3, "10002", "10000"), (4, "500", None),
        (5, None, "500"), (6, None, None), (7, "500", "0"), (8, "500", "-100"),
    ]
    monthly = spark.createDataFrame([(date(2017, m, 1), None if a is None else D(a)) for m, a, _ in cases], "month date, revenue decimal(18,2)")
    daily = spark.createDataFrame([(date(2017, m, 1), None if b is None else D(b)) for m, _, b in cases], "month date, revenue decimal(18,2)")
    failing = reconcile(monthly, daily, "month", ["revenue"], tolerance=0.0001)
    assert sorted(r.month.month for r in failing.collect()) == [3, 4, 5]
    rel = {r.month.month: r.rel_diff for r in failing.collect()}
    assert rel[3] == D("0.000200") and rel[4] is None and rel[5] is None


def test_assertions(spark):
    df = spark.createDataFrame(
        [("a", 1, D("0")), ("a", 1, D("100")), ("b", 1, D("-1")), (None, 2, D("101")), (None, 2, None)],
        "k string, line int, v decimal(18,2)",
    )
    assert not_null(df, "k").count() == 2
    assert [(r.k, r.n) for r in unique(df, "k").collect()] == [("a", 2)]
    assert sorted((r.k or "", r.line, r.n) for r in unique_together(df, ["k", "line"]).collect()) == [("", 2, 2), ("a", 1, 2)]
    assert [r.v for r in satisfies(df, F.col("v") >= 0).collect()] == [D("-1")]
    assert sorted(r.v for r in in_range(df, "v", 0, 100).collect()) == [D("-1"), D("101")]
    narrow = ddl("k string, line int, v decimal(4,2)")
    assert sorted(r.value for r in contract_violations(df, narrow, ["k"]).collect()) == ["100.00", "101.00"]
    with pytest.raises(ContractError):
        contract_violations(df.select("line", "k", "v"), narrow, ["k"])


def test_monthly_sums_equal_their_days(spark, sf001):
    from tillroll.plans.sales import sales_daily_job

    daily = sales_daily_job(spark, sf001)
    monthly = monthly_sales(daily)
    assert monthly.schema == SALES_MONTHLY
    rolled = daily.groupBy(F.trunc("order_date", "month").alias("month")).agg(F.sum("revenue").alias("r"), F.sum("orders").alias("o"))
    assert reconcile(monthly.select("month", "revenue", "orders"), rolled.select("month", F.col("r").alias("revenue"), F.col("o").alias("orders")),
                     "month", ["revenue", "orders"], 0.0).count() == 0
