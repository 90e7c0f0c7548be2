"""Which products and categories carry the business, and which sell together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numeric import exact_share, money, ratio, rounded
from tillroll.operators.running import running_total
from tillroll.plans.current import current_items
from tillroll.plans.enrich import translate_categories
from tillroll.plans.sales import exclude_statuses, sale_sides
from tillroll.plans.staging import stage_products
from tillroll.sources.tables import Tables

#: Shares of all revenue, in percent, below which products are of class A and of class B.
A_BELOW, B_BELOW = 80, 95


def product_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``product_id, revenue`` of every product with a sale line, 0 if no line has a price.

    Lines are summed per order and product before they meet the orders, so
    an order with a huge number of lines is joined as one row per product.
    """
    sold = items.where(F.col("product_id").isNotNull()).groupBy("order_id", "product_id").agg(F.sum("price").alias("price"))
    times = exclude_statuses(orders).groupBy("order_id").agg(F.count(F.lit(1)).alias("times"))
    revenue = F.sum(F.coalesce("price", F.lit(0)).cast("decimal(18,2)") * F.col("times").cast("decimal(10,0)"))
    return sold.join(times, "order_id").groupBy("product_id").agg(money(revenue).alias("revenue"))


def product_abc_classes(revenue: DataFrame) -> DataFrame:
    """Rank products by revenue and class them by the share of all revenue that ranks before them.

    Class A makes the first 80 percent, B the next 15, C the rest; without
    any revenue all are C.  Ties go to the smaller id.
    """
    ranked = running_total(revenue, [F.desc("revenue"), F.asc("product_id")], "revenue")
    through, percent = F.col("before") + F.col("revenue"), F.col("before") * 100
    below = lambda bound: (F.col("overall") > 0) & (percent < F.col("overall") * bound)
    return ranked.select(
        "product_id",
        "rank",
        "revenue",
        rounded(ratio(through.cast("decimal(28,2)"), F.col("overall").cast("decimal(28,2)")), 4).alias("cum_share"),
        F.when(below(A_BELOW), "A").when(below(B_BELOW), "B").otherwise("C").alias("class"),
    )


def baskets(raw_items: DataFrame, raw_products: DataFrame, lookup: DataFrame) -> DataFrame:
    """``basket, orders``: every set of English categories that were ordered together, and in how many orders.

    Current lines of any order count; those without an English category are left out.
    """
    labels = stage_products(raw_products).select("product_id", "product_category_name").distinct()
    named = translate_categories(labels, lookup).select("product_id", F.col("product_category_name_english").alias("category"))
    lines = current_items(raw_items).select("order_id", "product_id").distinct().join(named.where("category IS NOT NULL"), "product_id")
    sets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("basket"))
    return sets.groupBy("basket").agg(F.count(F.lit(1)).alias("orders"))


def category_affinity(sets: DataFrame) -> DataFrame:
    """Pairs of categories that share a basket, and how much more often than by chance (``lift``).

    ``sets`` holds each combination of categories once, so a pair is formed
    once per combination, not once per order.
    """
    pairs = F.flatten(F.transform("basket", lambda a: F.transform(
        F.filter("basket", lambda b: b >= a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))
    )))
    together = sets.select("orders", F.inline(pairs)).groupBy("category_a", "category_b").agg(F.sum("orders").alias("together"))
    # A category paired with itself: all baskets that hold it.
    alone = together.where("category_a = category_b")
    total = sets.agg(F.sum("orders").alias("all_orders"))
    held = lambda side: alone.select(F.col("category_a").alias(f"category_{side}"), F.col("together").alias(f"orders_{side}"))
    joined = together.where("category_a != category_b").join(held("a"), "category_a").join(held("b"), "category_b")
    lift = exact_share(_count("together") * _count("all_orders"), _count("orders_a") * _count("orders_b"), 4)
    return joined.crossJoin(F.broadcast(total)).select("category_a", "category_b", "together", "orders_a", "orders_b", lift.alias("lift"))


def _count(name: str):
    return F.col(name).cast("decimal(16,0)")


# Jobs.

def product_abc_classes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_abc_classes(product_revenue(*sale_sides(Tables(spark, base_dir))))


def category_affinity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_affinity(baskets(t.order_items, t.products, t.category_names))
