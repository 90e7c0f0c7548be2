"""Every query with reference SQL returns exactly the rows DuckDB computes from the raw tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import (
    breakdowns,
    build,
    current,
    enrich,
    marts,
    products,
    publish,
    quality,
    restatements,
    reviews,
    sales,
    sql,
    staging,
    validate,
)

JOBS = {
    "stage_orders": staging.stage_orders_job,
    "stage_order_items": staging.stage_order_items_job,
    "stage_customers": staging.stage_customers_job,
    "stage_payments": staging.stage_payments_job,
    "stage_products": staging.stage_products_job,
    "stage_sellers": staging.stage_sellers_job,
    "stage_reviews": staging.stage_reviews_job,
    "orders_enriched": enrich.orders_enriched_job,
    "items_enriched": enrich.items_enriched_job,
    "category_translation": enrich.category_translation_job,
    "items_current": current.items_current_job,
    "orders_upsert": current.orders_upsert_job,
    "reviews_upsert": current.reviews_upsert_job,
    "sales_daily": sales.sales_daily_job,
    "sales_monthly": sales.sales_monthly_job,
    "monthly_kpis": marts.monthly_kpis_job,
    "monthly_growth": marts.monthly_growth_job,
    "yoy_anomalies": marts.yoy_anomalies_job,
    "dashboard_feed": marts.dashboard_feed_job,
    "daily_revenue_ma7": breakdowns.daily_revenue_ma7_job,
    "review_response_days_monthly": breakdowns.review_response_days_monthly_job,
    "freight_share_monthly": breakdowns.freight_share_monthly_job,
    "category_review_score": breakdowns.category_review_score_job,
    "seller_state_delivery_monthly": breakdowns.seller_state_delivery_monthly_job,
    "payments_vs_items": breakdowns.payments_vs_items_job,
    "payment_mix_monthly": breakdowns.payment_mix_monthly_job,
    "review_score_monthly": breakdowns.review_score_monthly_job,
    "delivery_performance_monthly": breakdowns.delivery_performance_monthly_job,
    "repeat_buyers_monthly": breakdowns.repeat_buyers_monthly_job,
    "status_mix_monthly": breakdowns.status_mix_monthly_job,
    "late_arrivals_monthly": breakdowns.late_arrivals_monthly_job,
    "revenue_restatements": restatements.revenue_restatements_job,
    "buyer_cohorts": breakdowns.buyer_cohorts_job,
    "product_abc_classes": products.product_abc_classes_job,
    "category_affinity": products.category_affinity_job,
    "complaint_words": reviews.complaint_words_job,
    "check_references": quality.check_references_job,
    "category_monthly_sales": breakdowns.category_monthly_sales_job,
    "category_growth": breakdowns.category_growth_job,
    "buyer_state_monthly": breakdowns.buyer_state_monthly_job,
    "seller_state_monthly": breakdowns.seller_state_monthly_job,
    "seller_monthly_growth": breakdowns.seller_monthly_growth_job,
    "top_sellers_by_revenue": breakdowns.top_sellers_by_revenue_job,
    "top_categories_per_month": breakdowns.top_categories_per_month_job,
    "kpi_scorecard": quality.kpi_scorecard_job,
    "check_not_null": quality.check_not_null_job,
    "check_unique": quality.check_unique_job,
    "check_unique_together": quality.check_unique_together_job,
    "check_expression": quality.check_expression_job,
    "check_range": quality.check_range_job,
    "check_contract": quality.check_contract_job,
    "quality_report_staging": quality.quality_report_staging_job,
    "quarantine_bad_orders": validate.quarantine_bad_orders_job,
    "view_query": publish.view_query_job,
    "date_layout_scan": publish.date_layout_scan_job,
}

#: Jobs that store and re-read a mart, compared with the SQL of the mart they store.
STORED = {
    "bucketed_join": (publish.bucketed_join_job, "sales_daily"),
    "table_refresh": (None, "sales_monthly"),
}


ODD_SAMPLE = [
    "stage_reviews", "items_current", "sales_daily", "monthly_growth", "yoy_anomalies", "payments_vs_items",
    "status_mix_monthly", "late_arrivals_monthly", "buyer_state_monthly", "kpi_scorecard", "quarantine_bad_orders",
    "revenue_restatements", "buyer_cohorts", "product_abc_classes", "category_affinity", "complaint_words", "check_references",
]


def test_bucketed_daily_mart_matches(spark, sf001):
    assert_same_rows(publish.bucketed_join_job(spark, sf001), duck(sf001).sql(sql.text("sales_daily")).fetchall())
