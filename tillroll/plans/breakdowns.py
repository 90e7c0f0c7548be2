"""Monthly breakdowns of sales, payments, reviews, delivery and buyers.

Months are the first day of the purchase month.  Order-level breakdowns use
the current version of each order; sales breakdowns use the same sale rows
as the daily mart.  Per-series windows (per seller, per category) are
computed on monthly aggregates, so a seller with a large share of all lines
still contributes only one row per month to its window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import days_between, folded, hours_after, month_start
from tillroll.functions.numeric import count_dec, money, ratio, rounded, rounded_ratio
from tillroll.functions.timeseries import growth, moving_average, series_window
from tillroll.plans.current import current_items, current_orders
from tillroll.plans.enrich import translate_categories
from tillroll.plans.sales import order_totals, sale_rows_from, sale_sides
from tillroll.plans.staging import stage_customers, stage_payments, stage_products, stage_reviews, stage_sellers
from tillroll.sources.tables import Tables


def order_months(raw_orders: DataFrame) -> DataFrame:
    """``order_id, month``: the purchase month of each order's current version."""
    return current_orders(raw_orders).select("order_id", month_start("order_purchase_ts").alias("month"))


# Payments, reviews and line totals per order.

def payments_vs_items(raw_items: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Per order: current line totals (price + freight) against distinct payments.

    Both sides are aggregated per order before the full outer join, so the
    join reads two inputs already partitioned by ``order_id``.
    """
    lines = current_items(raw_items).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).cast("decimal(20,2)").alias("line_total")
    )
    paid = stage_payments(raw_payments).distinct().groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0))).cast("decimal(20,2)").alias("paid")
    )
    joined = lines.join(paid, "order_id", "full")
    diff = (F.col("paid") - F.col("line_total")).cast("decimal(21,2)")
    matched = F.coalesce(F.abs(diff) <= F.lit(0.01).cast("decimal(3,2)"), F.lit(False))
    return joined.select("order_id", "line_total", "paid", diff.alias("diff"), matched.alias("matched"))


def payment_mix_monthly(raw_payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, value and share of the month's value."""
    pays = stage_payments(raw_payments).distinct().join(order_months(raw_orders), "order_id", "left")
    per_type = pays.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(28,2)").alias("value"),
    )
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return per_type.withColumn("share", rounded(ratio(F.col("value"), month_total.cast("decimal(28,2)")), 4))


def review_score_monthly(raw_reviews: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per purchase month of the reviewed order: reviews, scored reviews, mean score and low-score share."""
    reviews = stage_reviews(raw_reviews).join(order_months(raw_orders), "order_id", "left")
    agg = reviews.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.sum("review_score").alias("_score_sum"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("_low"),
    )
    return agg.select(
        "month",
        "reviews",
        "scored",
        rounded_ratio(count_dec("_score_sum"), count_dec("scored"), 4).alias("avg_score"),
        rounded_ratio(count_dec("_low"), count_dec("scored"), 4).alias("low_share"),
    )


def delivery_performance_monthly(raw_orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, on-time share against the estimate, mean days to deliver.

    Delivery on the estimated day is on time.
    """
    delivered = current_orders(raw_orders).where(
        F.col("order_purchase_ts").isNotNull() & F.col("order_delivered_customer_ts").isNotNull()
    )
    deadline = F.date_add("order_estimated_delivery_date", 1).cast("timestamp_ntz")
    agg = delivered.groupBy(month_start("order_purchase_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("order_delivered_customer_ts") < deadline).alias("on_time"),
        F.avg(days_between("order_delivered_customer_ts", "order_purchase_ts")).alias("avg_days"),
    )
    return agg.select(
        "month",
        "delivered",
        "on_time",
        rounded_ratio(count_dec("on_time"), count_dec("delivered"), 4).alias("on_time_share"),
        "avg_days",
    )


def buyer_months(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Distinct ``(customer_unique_id, month)`` pairs of current orders with a purchase time."""
    orders = current_orders(raw_orders).where(F.col("order_purchase_ts").isNotNull())
    persons = stage_customers(raw_customers).select("customer_id", "customer_unique_id").distinct()
    return (
        orders.join(persons, "customer_id", "inner")
        .select("customer_unique_id", month_start("order_purchase_ts").alias("month"))
        .distinct()
    )


def repeat_buyers_monthly(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Per month: distinct buying persons, how many bought in an earlier month, and the new ones.

    Pairs are made distinct first, so a heavy buyer has at most one row per month.
    """
    pm = buyer_months(raw_orders, raw_customers)
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    agg = pm.withColumn("_first", first).groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("month") > F.col("_first")).alias("returning"),
    )
    return agg.withColumn("new_buyers", F.col("buyers") - F.col("returning"))


def buyer_cohorts(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Of the persons who first bought in a month, how many bought again so many months later.

    One row per cohort and distance with at least one order; ``retention`` is
    ``active / buyers``, and everybody is active in the cohort's own month.
    """
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    months = buyer_months(raw_orders, raw_customers).withColumn("cohort", first)
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active"))
    buyers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.select(
        "cohort", "months_since", buyers.alias("buyers"), "active",
        rounded_ratio(count_dec("active"), count_dec(buyers), 4).alias("retention"),
    )


def status_mix_monthly(raw_orders: DataFrame) -> DataFrame:
    """Per purchase month: current orders per status, compared regardless of case and surrounding spaces."""
    return current_orders(raw_orders).groupBy(
        month_start("order_purchase_ts").alias("month"), folded("order_status").alias("status")
    ).agg(F.count(F.lit(1)).alias("orders"))


def late_arrivals_monthly(raw_orders: DataFrame, raw_items: DataFrame, hours: int = 48) -> DataFrame:
    """Per purchase month: order rows and lines landing more than ``hours`` after purchase.

    A line takes the earliest purchase time among its order's rows.
    """
    orders = raw_orders.where(F.col("order_purchase_timestamp").isNotNull())
    order_side = orders.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(hours_after("ingested_at", "order_purchase_timestamp", hours)).alias("late_order_rows"),
    )
    first_purchase = orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("_purchase"))
    lines = raw_items.select("order_id", "ingested_at").join(first_purchase, "order_id", "inner")
    line_side = lines.groupBy(month_start("_purchase").alias("month")).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count_if(hours_after("ingested_at", "_purchase", hours)).alias("late_line_rows"),
    )
    joined = order_side.join(line_side, order_side["month"].eqNullSafe(line_side["month"]), "full")
    return joined.select(
        F.coalesce(order_side["month"], line_side["month"]).alias("month"),
        F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
        F.coalesce("late_order_rows", F.lit(0)).cast("bigint").alias("late_order_rows"),
        F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows"),
        F.coalesce("late_line_rows", F.lit(0)).cast("bigint").alias("late_line_rows"),
    )


# Sales breakdowns over the daily mart's sale rows.

def category_sale_lines(t: Tables) -> DataFrame:
    """Sale rows with a line, carrying the English category name (NULL when unknown)."""
    rows = sale_rows_from(t).where(F.col("order_item_id").isNotNull())
    return translate_categories(rows, t.category_names).withColumn(
        "category", F.col("product_category_name_english")
    )


def category_monthly_sales(lines: DataFrame) -> DataFrame:
    """Per purchase month and English category: distinct orders, lines and revenue."""
    return lines.groupBy(month_start("order_date").alias("month"), "category").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        money(F.sum("price")).alias("revenue"),
    )


def series_growth(df: DataFrame, by: list[str], value: str = "revenue", order: str = "month") -> DataFrame:
    """Add a three-row moving average and row-over-row growth of ``value`` within each series."""
    w = series_window(order, by)
    with_ma = moving_average(df, value, order, 3, by, out=f"{value}_ma_3m")
    return with_ma.withColumn("mom_pct", rounded(growth(F.col(value), F.lag(value, 1).over(w)), 4))


def category_growth(cms: DataFrame) -> DataFrame:
    return series_growth(cms.select("month", "category", "revenue"), ["category"]).select(
        "month", "category", "revenue", "revenue_ma_3m", "mom_pct"
    )


def buyer_state_monthly(totals: DataFrame) -> DataFrame:
    """Per purchase month and buyer state (case and spaces folded): orders, revenue, average order value.

    ``totals`` are ``order_totals`` by purchase date and buyer state.
    """
    agg = totals.groupBy(month_start("order_date").alias("month"), folded("customer_state", upper=True).alias("state")).agg(
        F.count_distinct("order_id").alias("orders"),
        money(F.sum("_revenue")).alias("revenue"),
    )
    return agg.withColumn("aov", rounded_ratio("revenue", count_dec("orders"), 2))


def seller_state_monthly(rows: DataFrame) -> DataFrame:
    """Per purchase month and seller state (case and spaces folded): lines, revenue, active sellers."""
    lines = rows.where(F.col("order_item_id").isNotNull())
    return lines.groupBy(month_start("order_date").alias("month"), folded("seller_state", upper=True).alias("state")).agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("price")).alias("revenue"),
        F.count_distinct("seller_id").alias("sellers"),
    )


def seller_monthly(rows: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines and revenue of sale rows with a line."""
    lines = rows.where(F.col("order_item_id").isNotNull() & F.col("seller_id").isNotNull())
    return lines.groupBy("seller_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("price")).alias("revenue"),
    )


def seller_monthly_growth(rows: DataFrame) -> DataFrame:
    return series_growth(seller_monthly(rows), ["seller_id"]).select(
        "seller_id", "month", "items", "revenue", "revenue_ma_3m", "mom_pct"
    )


def top_sellers_by_revenue(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue (NULL last, ties by id), ranked 1..k.

    ``orderBy().limit()`` runs as a per-partition top-k merged once, never a full sort.
    """
    lines = rows.where(F.col("order_item_id").isNotNull() & F.col("seller_id").isNotNull())
    per_seller = lines.groupBy("seller_id").agg(
        money(F.sum("price")).alias("revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()]
    top = per_seller.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "seller_id", "revenue", "items", "orders"
    )


def top_categories_per_month(cms: DataFrame, k: int = 3) -> DataFrame:
    """Within each month, the ``k`` categories with the highest revenue, ranked 1..k."""
    known = cms.where(F.col("category").isNotNull() & F.col("month").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc())
    return (
        known.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "category", "revenue")
    )


def daily_revenue_ma7(daily: DataFrame) -> DataFrame:
    """Seven-row moving average of daily revenue (days without sales are skipped, not filled)."""
    return moving_average(daily.select("order_date", "revenue"), "revenue", "order_date", 7, out="revenue_ma_7").orderBy(
        F.asc_nulls_last("order_date")
    )


def review_response_days_monthly(raw_reviews: DataFrame, raw_orders: DataFrame, within_days: int = 2) -> DataFrame:
    """Per purchase month of the reviewed order: how fast reviews are answered.

    Reviews are the latest row per review id.  ``answered`` counts reviews
    with both a creation and an answer time; ``avg_days`` is the mean of
    (answer - creation) in fractional days; ``answered_within_share`` is the
    share of answered reviews answered within ``within_days`` days, rounded
    half away from zero to 4 places.
    """
    reviews = stage_reviews(raw_reviews).join(order_months(raw_orders), "order_id", "left")
    days = days_between("review_answer_ts", "review_creation_ts")
    answered = reviews.where(F.col("review_answer_ts").isNotNull() & F.col("review_creation_ts").isNotNull())
    agg = answered.groupBy("month").agg(
        F.count(F.lit(1)).alias("answered"),
        F.avg(days).alias("avg_days"),
        F.count_if(days <= F.lit(float(within_days))).alias("_fast"),
    )
    return agg.select(
        "month",
        "answered",
        "avg_days",
        rounded_ratio(count_dec("_fast"), count_dec("answered"), 4).alias("answered_within_share"),
    )


def freight_share_monthly(rows: DataFrame) -> DataFrame:
    """Per purchase month and buyer state: freight as a share of what buyers pay for sale lines.

    Over sale rows with a line: ``price`` and ``freight`` are the sums;
    ``freight_share = freight / (price + freight)`` over lines with both
    values, rounded half away from zero to 4 places, NULL when that total is
    0 or there are none.  The state key folds case and surrounding spaces.
    """
    lines = rows.where(F.col("order_item_id").isNotNull())
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    agg = lines.groupBy(month_start("order_date").alias("month"), folded("customer_state", upper=True).alias("state")).agg(
        F.count(F.lit(1)).alias("items"),
        money(F.sum("price")).alias("price"),
        money(F.sum("freight_value")).alias("freight"),
        F.sum(F.when(both, F.col("freight_value"))).alias("_f"),
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("_t"),
    )
    return agg.select(
        "month", "state", "items", "price", "freight",
        rounded_ratio(F.col("_f").cast("decimal(28,2)"), F.col("_t").cast("decimal(28,2)"), 4).alias("freight_share"),
    )


def category_review_score(raw_reviews: DataFrame, raw_items: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per English category: reviews of orders holding it, scored reviews, mean score and low-score share.

    Reviews are the latest row per review id.  An order's categories come
    from its current lines (copies of a product row count once); a review
    counts once for every distinct category of its order, NULL category
    (unknown label or product) being its own group.  Mean and share are
    rounded half away from zero to 4 places, NULL without scored reviews.
    """
    labels = stage_products(products).select("product_id", "product_category_name").dropDuplicates(["product_id"])
    lines = current_items(raw_items).select("order_id", "product_id").join(labels, "product_id", "left")
    categories = translate_categories(lines, lookup).select(
        "order_id", F.col("product_category_name_english").alias("category")
    ).distinct()
    reviews = stage_reviews(raw_reviews).select("review_id", "order_id", "review_score")
    agg = reviews.join(categories, "order_id", "inner").groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.sum("review_score").alias("_score_sum"),
        F.count_if(F.col("review_score").isin(1, 2)).alias("_low"),
    )
    return agg.select(
        "category",
        "reviews",
        "scored",
        rounded_ratio(count_dec("_score_sum"), count_dec("scored"), 4).alias("avg_score"),
        rounded_ratio(count_dec("_low"), count_dec("scored"), 4).alias("low_share"),
    )


def seller_state_delivery_monthly(raw_orders: DataFrame, raw_items: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Per purchase month and seller state: delivered orders, on-time share and mean days to deliver.

    Orders are current versions with purchase and customer delivery times.
    An order counts once for every distinct seller state among the sellers
    of its current lines (state folded for case and surrounding spaces;
    NULL for unknown sellers).  On time means delivered before the day after
    the estimated date.  The share is rounded half away from zero to 4
    places; ``avg_days`` is fractional days as a double.
    """
    delivered = current_orders(raw_orders).where(
        F.col("order_purchase_ts").isNotNull() & F.col("order_delivered_customer_ts").isNotNull()
    )
    deadline = F.date_add("order_estimated_delivery_date", 1).cast("timestamp_ntz")
    orders = delivered.select(
        "order_id",
        month_start("order_purchase_ts").alias("month"),
        (F.col("order_delivered_customer_ts") < deadline).alias("on_time"),
        days_between("order_delivered_customer_ts", "order_purchase_ts").alias("days"),
    )
    states = stage_sellers(raw_sellers).select("seller_id", folded("seller_state", upper=True).alias("state")).distinct()
    order_states = (
        current_items(raw_items).select("order_id", "seller_id").distinct()
        .join(states, "seller_id", "left")
        .select("order_id", "state")
        .distinct()
    )
    agg = orders.join(order_states, "order_id", "inner").groupBy("month", "state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if("on_time").alias("on_time"),
        F.avg("days").alias("avg_days"),
    )
    return agg.select(
        "month", "state", "delivered", "on_time",
        rounded_ratio(count_dec("on_time"), count_dec("delivered"), 4).alias("on_time_share"),
        "avg_days",
    )


# Jobs.

def seller_state_delivery_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return seller_state_delivery_monthly(t.order_headers, t.order_items, t.sellers)


def category_review_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_review_score(t.order_reviews, t.order_items, t.products, t.category_names)


def review_response_days_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return review_response_days_monthly(t.order_reviews, t.order_headers)


def freight_share_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return freight_share_monthly(sale_rows_from(Tables(spark, base_dir), ["customer_unique_id", "customer_state"]))


def payments_vs_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payments_vs_items(t.order_items, t.payments)


def payment_mix_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payment_mix_monthly(t.payments, t.order_headers)


def review_score_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return review_score_monthly(t.order_reviews, t.order_headers)


def delivery_performance_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_performance_monthly(Tables(spark, base_dir).order_headers)


def repeat_buyers_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return repeat_buyers_monthly(t.order_headers, t.customers)


def buyer_cohorts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return buyer_cohorts(t.order_headers, t.customers)


def status_mix_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_mix_monthly(Tables(spark, base_dir).order_headers)


def late_arrivals_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return late_arrivals_monthly(t.order_headers, t.order_items)


def category_monthly_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_monthly_sales(category_sale_lines(Tables(spark, base_dir)))


def category_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_growth(category_monthly_sales_job(spark, base_dir))


def buyer_state_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    sides = sale_sides(Tables(spark, base_dir), ["customer_state"])
    return buyer_state_monthly(order_totals(*sides, by=["order_date", "customer_state"]))


def seller_state_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_state_monthly(sale_rows_from(Tables(spark, base_dir)))


def seller_monthly_growth_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seller_monthly_growth(sale_rows_from(Tables(spark, base_dir)))


def top_sellers_by_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_sellers_by_revenue(sale_rows_from(Tables(spark, base_dir)))


def top_categories_per_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_categories_per_month(category_monthly_sales_job(spark, base_dir))


def daily_revenue_ma7_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tillroll.plans.sales import sales_daily_job

    return daily_revenue_ma7(sales_daily_job(spark, base_dir))
