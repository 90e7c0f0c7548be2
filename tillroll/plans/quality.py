"""Declared data-quality checks, check reports, the KPI scorecard and reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.numeric import count_dec, rounded_ratio
from tillroll.operators.checks import Check, check_report, contract_violations, in_range, not_null, orphans, reconcile, satisfies, unique, unique_together
from tillroll.plans.enrich import enrich_items, enrich_orders
from tillroll.plans.marts import monthly_growth, monthly_kpis, yoy_anomalies
from tillroll.plans.sales import daily_sales_from, monthly_sales, order_totals, sale_sides
from tillroll.plans.staging import (
    stage_customers,
    stage_order_items,
    stage_orders,
    stage_payments,
    stage_products,
    stage_reviews,
    stage_sellers,
)
from tillroll.schemas import ddl
from tillroll.session import materialised
from tillroll.sources.tables import Tables

# The declared checks of the staging models.
STAGING_CHECKS = [
    Check("stage_orders", "not_null", "order_id"),
    Check("stage_orders", "not_null", "customer_id"),
    Check("stage_orders", "not_null", "order_purchase_ts"),
    Check("stage_orders", "unique", "order_id"),
    Check("stage_order_items", "not_null", "order_id"),
    Check("stage_order_items", "not_null", "order_item_id"),
    Check("stage_order_items", "not_null", "price"),
    Check("stage_customers", "not_null", "customer_id"),
    Check("stage_customers", "unique", "customer_id"),
    Check("stage_payments", "not_null", "order_id"),
    Check("stage_payments", "not_null", "payment_value"),
    Check("stage_products", "not_null", "product_id"),
    Check("stage_products", "unique", "product_id"),
    Check("stage_sellers", "not_null", "seller_id"),
    Check("stage_sellers", "unique", "seller_id"),
    Check("stage_reviews", "not_null", "review_id"),
    Check("stage_reviews", "not_null", "order_id"),
    Check("stage_reviews", "not_null", "review_score"),
    Check("stage_reviews", "unique", "review_id"),
]


def mart_checks(yoy_floor=None, yoy_cap=None) -> list[Check]:
    """The declared checks of the enriched models and marts.

    The growth mart's range comes from the growth parameters, passed as
    values or columns.
    """
    checks = [
        Check("orders_enriched", "not_null", "order_id"),
        Check("orders_enriched", "not_null", "order_date"),
        Check("orders_enriched", "unique", "order_id"),
        Check("items_enriched", "not_null", "order_id"),
        Check("items_enriched", "not_null", "order_item_id"),
        Check("items_enriched", "not_null", "item_total"),
        Check("items_enriched", "unique_together", "order_id,order_item_id"),
        Check("sales_daily", "not_null", "order_date"),
        Check("sales_daily", "unique", "order_date"),
    ]
    checks += [Check("sales_daily", "non_negative", c) for c in ("orders", "items", "revenue", "freight", "aov")]
    checks += [Check("sales_monthly", "not_null", "month"), Check("sales_monthly", "unique", "month")]
    checks += [Check("sales_monthly", "non_negative", c) for c in ("orders", "items", "revenue", "freight")]
    checks += [
        Check("monthly_kpis", "not_null", "month"),
        Check("monthly_kpis", "unique", "month"),
        Check("monthly_kpis", "non_negative", "price_per_item"),
        Check("monthly_kpis", "range", "items_per_order", 0, 100),
        Check("monthly_growth", "not_null", "month"),
        Check("monthly_growth", "unique", "month"),
        Check("monthly_growth", "range", "yoy_ma3_pct", yoy_floor, yoy_cap),
        Check("yoy_anomalies", "not_null", "month"),
        Check("yoy_anomalies", "unique", "month"),
    ]
    return checks


def build_models(t: Tables, stored: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> dict[str, DataFrame]:
    """The fourteen models as lazy DataFrames, wired by their lineage.

    The daily and monthly marts go through ``stored``, which may keep them as
    tables, so that all that reads them starts from there.
    """
    m: dict[str, DataFrame] = {
        "stage_orders": stage_orders(t.order_headers),
        "stage_order_items": stage_order_items(t.order_items),
        "stage_customers": stage_customers(t.customers),
        "stage_payments": stage_payments(t.payments),
        "stage_products": stage_products(t.products),
        "stage_sellers": stage_sellers(t.sellers),
        "stage_reviews": stage_reviews(t.order_reviews),
    }
    m["orders_enriched"] = enrich_orders(m["stage_orders"], m["stage_customers"])
    m["items_enriched"] = enrich_items(m["stage_order_items"], m["stage_products"], m["stage_sellers"])

    m["sales_daily"] = stored(daily_sales_from(m["orders_enriched"], m["items_enriched"]), "sales-daily")
    m["sales_monthly"] = stored(monthly_sales(m["sales_daily"]), "sales-monthly")
    m["monthly_kpis"] = monthly_kpis(m["sales_monthly"])
    m["monthly_growth"] = monthly_growth(m["sales_monthly"], t.yoy_params)
    m["yoy_anomalies"] = yoy_anomalies(m["sales_monthly"], t.yoy_params)
    return m


def growth_range_check(growth: DataFrame, params: DataFrame) -> DataFrame:
    """Failures of the growth mart's range check, with bounds taken from the parameter row."""
    p = params.limit(1)
    return growth.crossJoin(F.broadcast(p)).agg(
        F.count_if((F.col("yoy_ma3_pct") < F.col("yoy_floor")) | (F.col("yoy_ma3_pct") > F.col("yoy_cap"))).alias("failures")
    )


#: Columns of the landing tables that name a row of another table.
REFERENCES = {
    "order_items.order_id": "order_headers.order_id",
    "payments.order_id": "order_headers.order_id",
    "order_reviews.order_id": "order_headers.order_id",
    "order_headers.customer_id": "customers.customer_id",
    "order_items.product_id": "products.product_id",
    "order_items.seller_id": "sellers.seller_id",
    "products.product_category_name": "category_names.product_category_name",
}


def check_references(t: Tables) -> DataFrame:
    """One row per reference: rows and distinct values that name something that doesn't exist."""
    parts = []
    for child, parent in REFERENCES.items():
        (table, column), (of, key) = child.split("."), parent.split(".")
        parts.append(orphans(t[table], column, t[of], key).select(F.lit(child).alias("child"), F.lit(parent).alias("parent"), "*"))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("orphans") == 0)


# KPI scorecard.

#: How each dictionary KPI is evaluated from monthly revenue, items and orders.
KPI_FORMULAS = {
    "aov": ("revenue", "orders"),
    "price_per_item": ("revenue", "items"),
    "items_per_order": ("items", "orders"),
}


def range_test(value, acceptable_range):
    """Apply a range text: ``>=x`` means at least x; ``a-b`` means a to b inclusive."""
    text = F.trim(acceptable_range)
    at_least = F.regexp_extract(text, r"^>=\s*(-?[0-9.]+)$", 1)
    low = F.regexp_extract(text, r"^(-?[0-9.]+)\s*-\s*(-?[0-9.]+)$", 1)
    high = F.regexp_extract(text, r"^(-?[0-9.]+)\s*-\s*(-?[0-9.]+)$", 2)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(at_least != "", value >= at_least.cast("decimal(38,10)"))
        .when(low != "", value.between(low.cast("decimal(38,10)"), high.cast("decimal(38,10)")))
    )


def kpi_scorecard(totals: DataFrame, definitions: DataFrame) -> DataFrame:
    """Each dictionary KPI per month from a true distinct order count, tested against its range.

    ``totals`` are ``order_totals`` by purchase date.
    """
    monthly = totals.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("_revenue").alias("revenue"),
        F.sum("_items").alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )
    kpis = definitions.select("kpi", "acceptable_range")
    joined = monthly.crossJoin(kpis)
    value = F.lit(None).cast("decimal(18,4)")
    for name, (num, den) in reversed(list(KPI_FORMULAS.items())):
        n = F.col(num).cast("decimal(28,2)") if num == "revenue" else count_dec(num)
        value = F.when(F.col("kpi") == name, rounded_ratio(n, count_dec(den), 4)).otherwise(value)
    scored = joined.withColumn("value", F.when(F.col("revenue").isNotNull(), value))
    return scored.select("month", "kpi", "value", range_test(F.col("value"), F.col("acceptable_range")).alias("in_range"))


# Jobs.

def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order rows without a customer delivery time."""
    return not_null(stage_orders(Tables(spark, base_dir).order_headers), "order_delivered_customer_ts")


def check_unique_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw review ids that occur more than once, with their counts."""
    return unique(Tables(spark, base_dir).order_reviews.select("review_id"), "review_id")


def check_unique_together_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order and line-number pairs repeated among the enriched lines."""
    t = Tables(spark, base_dir)
    items = enrich_items(stage_order_items(t.order_items), stage_products(t.products), stage_sellers(t.sellers))
    return unique_together(items, ["order_id", "order_item_id"])


def check_expression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged lines whose freight is not below their price."""
    return satisfies(stage_order_items(Tables(spark, base_dir).order_items), F.col("freight_value") < F.col("price"))


def check_range_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments whose instalment count lies outside 1 to 12."""
    return in_range(stage_payments(Tables(spark, base_dir).payments), "payment_installments", 1, 12)


#: Staged order lines declared with a price type too narrow for large prices.
NARROW_ITEMS_CONTRACT = ddl(
    "order_id string, order_item_id int, product_id string, seller_id string, "
    "shipping_limit_ts timestamp_ntz, price decimal(6,2), freight_value decimal(18,2)"
)


def check_contract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged line values that the narrow line contract cannot hold."""
    items = stage_order_items(Tables(spark, base_dir).order_items)
    return contract_violations(items, NARROW_ITEMS_CONTRACT, ["order_id", "order_item_id"])


def check_references_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_references(Tables(spark, base_dir))


def quality_report_staging_job(spark: SparkSession, base_dir: str) -> DataFrame:
    models = build_models(Tables(spark, base_dir))
    return check_report(models, STAGING_CHECKS)


def quality_report_marts(t: Tables) -> DataFrame:
    """The declared checks of the enriched models and marts; the marts are stored once and read by every check."""
    models = build_models(t, stored=materialised)
    checks = [c for c in mart_checks() if c.kind != "range" or c.model != "monthly_growth"]
    report = check_report(models, checks)
    growth = growth_range_check(models["monthly_growth"], t.yoy_params).select(
        F.lit("monthly_growth").alias("model"),
        F.lit("range").alias("check"),
        F.lit("yoy_ma3_pct").alias("column"),
        F.col("failures").cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)
    return report.unionByName(growth)


def quality_report_marts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_report_marts(Tables(spark, base_dir))


def kpi_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return kpi_scorecard(order_totals(*sale_sides(t)), t.kpi_definitions)


def reconcile_months(monthly: DataFrame, daily: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Stored monthly totals against the sum of their days, for the four additive measures."""
    rolled = daily.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("items").alias("items"),
        F.sum("orders").alias("orders"),
        F.sum("freight").alias("freight"),
    )
    return reconcile(monthly, rolled, "month", ["revenue", "items", "orders", "freight"], tolerance)
