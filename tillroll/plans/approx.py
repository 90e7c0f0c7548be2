"""Approximate and sampled analytics, and the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.graph import connected_components
from tillroll.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from tillroll.plans.breakdowns import category_sale_lines
from tillroll.plans.sales import daily_sales_from_tables, monthly_sales, sale_rows_from
from tillroll.sources.tables import Tables

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_buyers_monthly(raw_orders: DataFrame, raw_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++, no exact distinct)."""
    from tillroll.plans.current import current_orders
    from tillroll.plans.staging import stage_customers

    orders = current_orders(raw_orders).where(F.col("order_purchase_ts").isNotNull())
    persons = stage_customers(raw_customers).select("customer_id", "customer_unique_id")
    joined = orders.join(persons.dropDuplicates(["customer_id", "customer_unique_id"]), "customer_id", "inner")
    return joined.groupBy(month_start("order_purchase_ts").alias("month")).agg(
        approx_distinct("customer_unique_id", rsd).cast("bigint").alias("buyers_est")
    )


def approx_price_quantiles_by_category(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact line count and approximate median, p90 and p99 of line price."""
    priced = lines.where(F.col("price").isNotNull())
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        approx_quantiles("price", QUANTILES, accuracy).alias("_q"),
    )
    return agg.select(
        "category",
        "lines",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def approx_heavy_sellers(raw_items: DataFrame, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Sellers holding at least ``support`` of all order lines, with approximate line counts."""
    return heavy_hitters(raw_items, "seller_id", support, error).select(
        "seller_id", F.col("count_est").alias("lines_est")
    )


def sampled_monthly_revenue(rows: DataFrame, monthly: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of sale lines, scaled by ``1/fraction``.

    One row per month of the monthly mart; months with no sampled line get 0.
    """
    lines = rows.where(F.col("order_item_id").isNotNull())
    kept = bernoulli_sample(lines, fraction, seed)
    scale = F.lit(str(round(1.0 / fraction, 6))).cast("decimal(12,6)")
    est = kept.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum("price").alias("_kept"),
    )
    months = monthly.select("month")
    joined = months.join(est, months["month"].eqNullSafe(est["month"]), "left").select(
        months["month"], "sampled_lines", "_kept"
    )
    return joined.select(
        "month",
        F.coalesce("sampled_lines", F.lit(0)).cast("bigint").alias("sampled_lines"),
        F.round(F.coalesce(F.col("_kept") * scale, F.lit(0)), 2).cast("decimal(20,2)").alias("revenue_est"),
    )


def copurchase_components(raw_items: DataFrame) -> DataFrame:
    """Products grouped into connected components of the co-purchase graph (linked through shared orders)."""
    return connected_components(raw_items, "order_id", "product_id").select("product_id", "component", "size")


# Jobs.

def approx_distinct_buyers_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approx_distinct_buyers_monthly(t.order_headers, t.customers)


def approx_price_quantiles_by_category_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_price_quantiles_by_category(category_sale_lines(Tables(spark, base_dir)))


def approx_heavy_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_heavy_sellers(Tables(spark, base_dir).order_items)


def sampled_monthly_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return sampled_monthly_revenue(sale_rows_from(t), monthly_sales(daily_sales_from_tables(t)))


def copurchase_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return copurchase_components(Tables(spark, base_dir).order_items)
