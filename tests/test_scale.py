"""Plans and splits that must hold at any size."""

from tillroll.plans.sales import sales_daily_job


def test_daily_sales_reads_each_fact_table_once(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sales_daily_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("order_headers" in s for s in scans) == sum("order_items" in s for s in scans) == 1
