"""Staging models: pick, rename and type the raw columns, one staged row per raw row.

Staging never trims, re-cases or deduplicates (except reviews, which keep the
latest row per review id); cleaning decisions belong to later models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.dedup import latest_per_key
from tillroll.schemas import MONEY
from tillroll.sources.tables import Tables


def order_columns() -> list:
    """Staged order columns as expressions over the raw order table."""
    return [
        F.col("order_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("order_status").cast("string"),
        F.col("order_purchase_timestamp").cast("timestamp_ntz").alias("order_purchase_ts"),
        F.col("order_approved_at").cast("timestamp_ntz").alias("order_approved_ts"),
        F.col("order_delivered_carrier_date").cast("timestamp_ntz").alias("order_delivered_carrier_ts"),
        F.col("order_delivered_customer_date").cast("timestamp_ntz").alias("order_delivered_customer_ts"),
        F.col("order_estimated_delivery_date").cast("date").alias("order_estimated_delivery_date"),
    ]


def stage_orders(raw: DataFrame) -> DataFrame:
    return raw.select(*order_columns())


def item_columns() -> list:
    """Staged order line columns as expressions over the raw line table."""
    return [
        F.col("order_id").cast("string"),
        F.col("order_item_id").cast("int"),
        F.col("product_id").cast("string"),
        F.col("seller_id").cast("string"),
        F.col("shipping_limit_date").cast("timestamp_ntz").alias("shipping_limit_ts"),
        F.col("price").cast(MONEY),
        F.col("freight_value").cast(MONEY),
    ]


def stage_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(*item_columns())


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id").cast("string"),
        F.col("customer_unique_id").cast("string"),
        F.col("customer_city").cast("string"),
        F.col("customer_state").cast("string"),
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("order_id").cast("string"),
        F.col("payment_sequential").cast("int"),
        F.col("payment_type").cast("string"),
        F.col("payment_installments").cast("int"),
        F.col("payment_value").cast(MONEY),
    )


def stage_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("product_id").cast("string"),
        F.col("product_category_name").cast("string"),
        F.col("product_weight_g").cast(MONEY),
        F.col("product_length_cm").cast(MONEY),
        F.col("product_height_cm").cast(MONEY),
        F.col("product_width_cm").cast(MONEY),
    )


def stage_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("seller_id").cast("string"),
        F.col("seller_city").cast("string"),
        F.col("seller_state").cast("string"),
    )


REVIEW_COLUMNS = [
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_ts",
    "review_answer_ts",
]


def review_columns() -> list:
    """Typed review columns as expressions over the raw review table."""
    return [
        F.col("review_id").cast("string"),
        F.col("order_id").cast("string"),
        F.col("review_score").cast("int"),
        F.col("review_comment_title").cast("string"),
        F.col("review_comment_message").cast("string"),
        F.col("review_creation_date").cast("timestamp_ntz").alias("review_creation_ts"),
        F.col("review_answer_timestamp").cast("timestamp_ntz").alias("review_answer_ts"),
    ]


def type_reviews(raw: DataFrame) -> DataFrame:
    """Typed review columns, every raw row kept."""
    return raw.select(*review_columns())


def latest_reviews(typed: DataFrame) -> DataFrame:
    """One row per review id: the most recent by answer time, else creation time.

    A row with neither time counts as newest.  Ties go to the smallest
    order id, then to the smallest remaining values in column order (NULL
    first), so the choice never depends on row order.  Idempotent.
    """
    recency = F.coalesce("review_answer_ts", "review_creation_ts")
    order = [recency.desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in REVIEW_COLUMNS[1:]]
    return latest_per_key(typed, ["review_id"], order).select(*REVIEW_COLUMNS)


def stage_reviews(raw: DataFrame) -> DataFrame:
    return latest_reviews(type_reviews(raw))


# Jobs over a folder of landing tables.

def stage_orders_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_orders(Tables(spark, base_dir).order_headers)


def stage_order_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_order_items(Tables(spark, base_dir).order_items)


def stage_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_customers(Tables(spark, base_dir).customers)


def stage_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_payments(Tables(spark, base_dir).payments)


def stage_products_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_products(Tables(spark, base_dir).products)


def stage_sellers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_sellers(Tables(spark, base_dir).sellers)


def stage_reviews_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stage_reviews(Tables(spark, base_dir).order_reviews)
