"""Daily and monthly sales marts.

A *sale row* is an enriched order row whose status is a sale, left-joined
with its enriched lines.  Orders without lines stay (once per order row, with
NULL line columns) and lower the average order value; lines of unknown
orders drop out.  Repeats and join fan-out are kept on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.numeric import count_dec, money, ratio, rounded, rounded_ratio
from tillroll.operators.joins import left_join_split_right
from tillroll.plans.enrich import enrich_items, orders_with_buyer
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products, stage_sellers
from tillroll.sources.tables import Tables

#: Statuses that are not sales; matched exactly (case and spaces matter).
EXCLUDED_STATUSES = ("canceled", "unavailable")


def exclude_statuses(orders: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Drop orders whose status is in ``statuses``; a NULL status is dropped too."""
    return orders.where(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*statuses))


def sale_rows(orders: DataFrame, items: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Selling order rows left-joined with their lines on ``order_id``.

    The status filter is pushed to the order scan; the join shuffles both
    sides by ``order_id`` (or reads co-bucketed tables without a shuffle).
    It is written as matched rows plus unmatched orders, so that an order
    with a huge number of lines can be split across tasks.
    """
    return left_join_split_right(exclude_statuses(orders, statuses), items, "order_id")


def sale_rows_from(t: Tables, buyer_columns: Sequence[str] = ("customer_unique_id",)) -> DataFrame:
    """Sale rows built from landing tables, carrying the chosen buyer columns.

    Column pruning drops whatever a caller does not select.
    """
    return sale_rows(*sale_sides(t, buyer_columns))


def sale_sides(t: Tables, buyer_columns: Sequence[str] = ("customer_unique_id",)) -> tuple[DataFrame, DataFrame]:
    """Enriched orders and enriched lines, the two sides of sale rows."""
    customers = stage_customers(t.customers).select("customer_id", *buyer_columns)
    orders = orders_with_buyer(stage_orders(t.order_headers), customers)
    return orders, enrich_items(stage_order_items(t.order_items), stage_products(t.products), stage_sellers(t.sellers))


def daily_sales(rows: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Per purchase date: distinct orders, lines, revenue, freight and average order value.

    ``orders`` counts distinct non-NULL order ids, undoing the join fan-out;
    ``items`` counts non-NULL line numbers.  ``aov`` is 0 when no order id is
    present and NULL when revenue is NULL.  Sorted by date.

    The distinct count is done in two plain aggregations: first per (date,
    order), which rows already partitioned by ``order_id`` (the output of the
    order-to-line join) satisfy without a shuffle, then per date over one
    row per order.  A distinct aggregate would shuffle every sale row on
    (date, order id) once more.
    """
    per_order = rows.groupBy(F.col(date_col).alias("order_date"), "order_id").agg(
        F.count("order_item_id").alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    return _per_day(per_order)


def order_totals(
    orders: DataFrame, items: DataFrame, by: Sequence[str] = ("order_date",), statuses: Sequence[str] = EXCLUDED_STATUSES
) -> DataFrame:
    """Lines, revenue and freight of every selling order, one row per order and ``by`` columns of its order rows.

    Each order's lines are summed before the join.  The sums are formed
    map-side, so an order with a huge number of lines costs one row per task.
    The join then meets one row per order, both fact tables are read once,
    and repeated order rows still count their lines each.
    """
    totals = items.groupBy("order_id").agg(
        F.count("order_item_id").alias("_items"),
        F.sum("price").alias("_revenue"),
        F.sum("freight_value").alias("_freight"),
    )
    return (
        exclude_statuses(orders, statuses)
        .join(totals, "order_id", "left")
        .groupBy(*by, "order_id")
        .agg(
            F.sum(F.coalesce("_items", F.lit(0))).alias("_items"),
            F.sum("_revenue").alias("_revenue"),
            F.sum("_freight").alias("_freight"),
        )
    )


def daily_sales_from(orders: DataFrame, items: DataFrame, statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """``daily_sales`` of enriched orders and lines."""
    return _per_day(order_totals(orders, items, statuses=statuses))


def _per_day(per_order: DataFrame) -> DataFrame:
    """Daily sales from one row per purchase date and order."""
    agg = per_order.groupBy("order_date").agg(
        F.count("order_id").alias("orders"),
        F.sum("_items").alias("items"),
        money(F.sum("_revenue")).alias("revenue"),
        money(F.sum("_freight")).alias("freight"),
    )
    aov = (
        F.when(F.col("revenue").isNull(), F.lit(None))
        .when(F.col("orders") == 0, F.lit(0))
        .otherwise(ratio("revenue", count_dec("orders")))
    )
    return agg.withColumn("aov", rounded(aov, 6, 38)).orderBy(F.asc_nulls_last("order_date"))


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Roll daily sales up to calendar months; ratios are computed from the monthly sums.

    Months without sales have no row (gaps are not filled).  Every monthly
    sum equals the sum of its days.
    """
    agg = daily.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("orders").alias("orders"),
        F.sum("items").alias("items"),
        money(F.sum("revenue")).alias("revenue"),
        money(F.sum("freight")).alias("freight"),
    )
    return agg.select(
        "month",
        "orders",
        "items",
        "revenue",
        "freight",
        rounded_ratio("revenue", count_dec("orders"), 6, 38).alias("aov"),
        rounded_ratio("revenue", count_dec("items"), 6, 38).alias("price_per_item"),
        rounded_ratio(count_dec("items"), count_dec("orders"), 6, 38).alias("items_per_order"),
    )


# Jobs.

def daily_sales_from_tables(t: Tables) -> DataFrame:
    return daily_sales_from(*sale_sides(t))


def sales_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_sales_from_tables(Tables(spark, base_dir))


def sales_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_sales(sales_daily_job(spark, base_dir))
