"""Physical plans: work stays in the JVM, filters and column choices reach the scan, co-bucketed joins do not shuffle."""

from __future__ import annotations

from datetime import date

import pytest

from tests.test_reference_sql import JOBS
from tillroll.plans.publish import bucketed_sales_daily
from tillroll.plans.sales import sales_daily_job
from tillroll.plans.staging import stage_orders
from tillroll.sources.storage import read_date_range, save_by_date
from tillroll.sources.tables import Tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_mart_runs_without_python(spark, sf001):
    plan = plan_of(sales_daily_job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(stage_orders(Tables(spark, sf001).order_headers).select("order_id", "order_status"))
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_date_range_read_pushes_filters_and_prunes_years(spark, sf001, tmp_path):
    path = str(tmp_path / "daily")
    daily = sales_daily_job(spark, sf001)
    save_by_date(daily, path, "order_date")
    part = read_date_range(spark, path, "order_date", date(2018, 3, 1), date(2018, 3, 31))
    plan = plan_of(part)
    assert "PushedFilters" in plan and "order_date" in plan.split("PushedFilters")[1].split("]")[0]
    assert "PartitionFilters" in plan
    folders = [p.name for p in (tmp_path / "daily").iterdir() if p.is_dir()]
    assert folders and all(f.startswith("_year=") for f in folders) and len(folders) < 10
    assert part.count() == daily.where("order_date between '2018-03-01' and '2018-03-31'").count()


def test_bucketed_order_join_does_not_shuffle_the_facts(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        daily = bucketed_sales_daily(spark, Tables(spark, sf001), str(tmp_path), buckets=8)
        plan = daily._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join = [line for line in plan.splitlines() if "SortMergeJoin [order_id" in line]
    assert join and "Bucketed: true" in plan, plan
    assert "Exchange hashpartitioning(customer_id" in plan, "the plan should still show the other shuffles"
    # The order-to-line join reads both bucketed scans directly: no exchange below it on order_id.
    assert "Exchange hashpartitioning(order_id" not in plan


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"orders_upsert", "reviews_upsert", "quarantine_bad_orders", "date_layout_scan"}))
def test_jobs_keep_work_in_the_jvm(spark, sf0001, name):
    plan = plan_of(JOBS[name](spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
