"""Enriched models: orders with their buyer, lines with product and seller.

Dimensions are joined as they are, without deduplication: a dimension key
that occurs k times multiplies the fact row k times, as the models define.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import day_of
from tillroll.operators.joins import salted_left_join
from tillroll.plans.staging import stage_customers, stage_order_items, stage_orders, stage_products, stage_sellers
from tillroll.sources.tables import Tables

ORDERS_ENRICHED = [
    "order_id",
    "customer_id",
    "customer_unique_id",
    "order_date",
    "order_purchase_ts",
    "order_approved_ts",
    "order_delivered_carrier_ts",
    "order_delivered_customer_ts",
    "order_estimated_delivery_date",
    "order_status",
]

ITEMS_ENRICHED = [
    "order_id",
    "order_item_id",
    "product_id",
    "product_category_name",
    "seller_id",
    "seller_state",
    "seller_city",
    "price",
    "freight_value",
    "item_total",
]


def orders_with_buyer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged orders left-joined with every matching buyer record, all buyer columns kept."""
    return orders.join(customers, "customer_id", "left").withColumn("order_date", day_of("order_purchase_ts"))


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the person id and purchase date; orders of unknown buyers stay, every status is kept."""
    return orders_with_buyer(orders, customers.select("customer_id", "customer_unique_id")).select(*ORDERS_ENRICHED)


def enrich_items(items: DataFrame, products: DataFrame, sellers: DataFrame, salts: int = 8) -> DataFrame:
    """Add category and seller location, and ``item_total = price + freight_value``.

    One seller may carry a large share of all lines, so the seller lookup is
    salted; the product lookup relies on adaptive skew handling.
    """
    with_product = items.join(products.select("product_id", "product_category_name"), "product_id", "left")
    with_seller = salted_left_join(
        with_product,
        sellers.select("seller_id", "seller_state", "seller_city"),
        "seller_id",
        salts=salts,
        salt_from=["order_id", "order_item_id", "product_id"],
    )
    return with_seller.withColumn("item_total", F.col("price") + F.col("freight_value")).select(*ITEMS_ENRICHED)


def translate_categories(df: DataFrame, lookup: DataFrame, label: str = "product_category_name") -> DataFrame:
    """Add ``product_category_name_english`` for the exactly equal label; NULL when unknown.

    The lookup holds one row per label.  It is not broadcast by hint: Spark
    broadcasts it when its measured size is under the broadcast threshold
    (as a fixed reference table is), and shuffles otherwise.
    """
    names = lookup.select(F.col("product_category_name").alias(label), "product_category_name_english")
    return df.join(names, label, "left")


# Jobs.

def orders_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich_orders(stage_orders(t.order_headers), stage_customers(t.customers))


def items_enriched_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return enrich_items(stage_order_items(t.order_items), stage_products(t.products), stage_sellers(t.sellers))


def category_translation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    products = stage_products(t.products).select("product_id", "product_category_name")
    return translate_categories(products, t.category_names).select(
        "product_id", "product_category_name", "product_category_name_english"
    )
