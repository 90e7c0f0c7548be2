"""Marts that other sessions read by name: the same rows as the jobs of that name, and always the current ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.plans import marts, publish, sales, views
from tillroll.sources.tables import Tables

JOBS = {
    "sales_daily": sales.sales_daily_job,
    "sales_monthly": sales.sales_monthly_job,
    "monthly_kpis": marts.monthly_kpis_job,
    "monthly_growth": marts.monthly_growth_job,
    "yoy_anomalies": marts.yoy_anomalies_job,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_new_session_reads_every_mart(spark, request, tmp_path, folder):
    base_dir = request.getfixturevalue(folder)
    database = publish.new_database(spark, "test")
    full = Tables(spark, base_dir)
    first = full.replace(order_headers=full.order_headers.where("month(ingested_at) < 7"))
    publish.refresh_shared_marts(spark, first, str(tmp_path), database)
    for name in JOBS:
        spark.newSession().table(f"{database}.{name}").count()
    publish.refresh_shared_marts(spark, full, str(tmp_path), database)
    for name, job in JOBS.items():
        want = job(spark, base_dir)
        got = spark.newSession().table(f"{database}.{name}")
        assert got.columns == want.columns
        assert_same_rows(got, want)
        assert_same_rows(spark.table(f"{database}.{name}"), want)


def test_views_flag_growth_like_the_mart(spark, sf001):
    """Parameters tight enough for every flag to come up."""
    tight = marts.growth_params(spark, "-0.05", "0.10", "15000.00")
    monthly = sales.sales_monthly_job(spark, sf001)
    monthly.createOrReplaceTempView("tight_months")
    tight.createOrReplaceTempView("tight_params")
    text = {n: (views.HERE / f"{n}.sql").read_text() for n in ("yoy_anomalies", "monthly_growth")}
    spark.sql(text["yoy_anomalies"].format(sales_monthly="tight_months", yoy_params="tight_params")).createOrReplaceTempView("tight_yoy")
    want = marts.yoy_anomalies(monthly, tight)
    flags = want.agg(*(F.bool_or(c) for c in ("was_base_small", "was_capped_low", "was_capped_high"))).first()
    assert all(flags)
    assert_same_rows(spark.table("tight_yoy"), want)
    assert_same_rows(spark.sql(text["monthly_growth"].format(yoy_anomalies="tight_yoy")), marts.monthly_growth(monthly, tight))


def test_view_shows_files_added_later(spark, sf0001, tmp_path):
    folder = tmp_path / "landing"
    for name in views.SOURCES["sales_daily"]:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        kept = table.where("order_purchase_timestamp < '2017-07-01'") if name == "order_headers" else table
        kept.write.parquet(str(folder / f"{name}.parquet"))
    database = publish.new_database(spark, "test")
    publish.publish_live_kpis(spark, str(folder), database)
    read = lambda: spark.table(f"{database}.monthly_kpis")
    assert read().agg(F.max("month").cast("string")).first()[0] == "2017-06-01"
    late = spark.read.parquet(f"{sf0001}/order_headers.parquet").where("NOT coalesce(order_purchase_timestamp < '2017-07-01', false)")
    late.write.mode("append").parquet(str(folder / "order_headers.parquet"))
    assert_same_rows(read(), marts.monthly_kpis_job(spark, sf0001))
