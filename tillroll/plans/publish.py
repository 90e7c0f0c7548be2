"""Publishing marts: named views, date-clustered storage and co-bucketed facts."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.checks import conform
from tillroll.plans import views
from tillroll.plans.sales import daily_sales, daily_sales_from_tables, exclude_statuses, monthly_sales, sales_daily_job
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products, stage_sellers
from tillroll.schemas import SALES_DAILY, SALES_MONTHLY
from tillroll.session import run_dir
from tillroll.sources.storage import TableStore, read_date_range, save_by_date, save_by_key
from tillroll.sources.tables import Tables, table_path


def new_database(spark: SparkSession, name: str) -> str:
    """An empty database with a name of its own."""
    database = f"{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE `{database}`")
    return database


def publish_live_kpis(spark: SparkSession, base_dir: str, database: str) -> None:
    """Publish the daily, monthly and KPI marts in ``database`` as views over the landing tables' folders.

    Every query that reads them sees the files that the folders hold by then.
    """
    raw = {name: f"parquet.`{table_path(base_dir, name)}`" for name in views.SOURCES["sales_daily"]}
    for name in ("sales_daily", "sales_monthly", "monthly_kpis"):
        views.publish(spark, database, name, raw)


def refresh_shared_marts(spark: SparkSession, tables: Tables, folder: str, database: str) -> None:
    """Rebuild the five marts that other sessions read by name in ``database``.

    The daily and monthly marts are stored under ``folder`` and replaced
    whole; the other three are views over the stored monthly mart and the
    stored growth parameters.  A session that has read a table before sees
    the new copy once it refreshes that table.
    """
    store = TableStore(spark, folder)
    store.publish(database, "yoy_params", tables.yoy_params)
    store.publish(database, "sales_daily", conform(daily_sales_from_tables(tables), SALES_DAILY))
    store.publish(database, "sales_monthly", conform(monthly_sales(store.read("sales_daily")), SALES_MONTHLY))
    for name in ("monthly_kpis", "yoy_anomalies", "monthly_growth"):
        views.publish(spark, database, name, {})


def view_query_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the monthly KPI mart as view ``monthly_kpis`` and select 2017 by name."""
    database = new_database(spark, "live")
    publish_live_kpis(spark, base_dir, database)
    return spark.sql(
        f"SELECT * FROM {database}.monthly_kpis WHERE month BETWEEN DATE'2017-01-01' AND DATE'2017-12-01' ORDER BY month"
    )


def date_layout_scan_job(spark: SparkSession, base_dir: str, start: date = date(2018, 3, 1), end: date = date(2018, 3, 31)) -> DataFrame:
    """Store the daily mart clustered by date, then read one month back with file skipping."""
    path = f"{run_dir(spark, 'sales_daily_by_date')}/sales_daily"
    save_by_date(sales_daily_job(spark, base_dir), path, "order_date")
    return read_date_range(spark, path, "order_date", start, end).orderBy("order_date")


def bucketed_sales_daily(spark: SparkSession, t: Tables, folder: str, buckets: int = 16) -> DataFrame:
    """Daily sales computed from copies of orders and lines co-bucketed by ``order_id``.

    The order-to-line join is done first, on the bucketed copies, so it
    reads matching buckets side by side without a shuffle; buyer, product
    and seller lookups follow.  Left joins on different keys of the order
    and line sides commute, so the result equals the daily mart.
    """
    suffix = uuid.uuid4().hex[:8]
    orders_tbl = save_by_key(
        stage_orders(t.order_headers), f"orders_by_id_{suffix}", f"{folder}/orders", ["order_id"], buckets
    )
    items_tbl = save_by_key(
        stage_order_items(t.order_items), f"items_by_id_{suffix}", f"{folder}/items", ["order_id"], buckets
    )
    joined = exclude_statuses(orders_tbl).join(items_tbl, "order_id", "left")
    customers = stage_customers(t.customers).select("customer_id", "customer_unique_id")
    with_buyer = joined.join(customers, "customer_id", "left").withColumn("order_date", F.col("order_purchase_ts").cast("date"))
    products = stage_products(t.products).select("product_id", "product_category_name")
    sellers = stage_sellers(t.sellers).select("seller_id", "seller_state")
    rows = with_buyer.join(products, "product_id", "left").join(sellers, "seller_id", "left")
    return daily_sales(rows)


def bucketed_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bucketed_sales_daily(spark, Tables(spark, base_dir), run_dir(spark, "bucketed"))
