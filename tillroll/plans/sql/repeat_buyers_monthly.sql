-- Distinct buying persons per month and how many had bought in an earlier month.
WITH current_orders AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v
WHERE rn = 1
),
buyer_months AS (
    SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_ts) AS DATE) AS month
    FROM current_orders o
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) c ON c.customer_id = o.customer_id
    WHERE o.order_purchase_ts IS NOT NULL
)
SELECT month, CAST(COUNT(*) AS BIGINT) AS buyers,
       CAST(COUNT(*) FILTER (WHERE month > first_month) AS BIGINT) AS returning,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE month > first_month) AS BIGINT) AS new_buyers
FROM (SELECT *, MIN(month) OVER (PARTITION BY customer_unique_id) AS first_month FROM buyer_months) b
GROUP BY month
