-- Payments per purchase month and type, with each type's share of the month's value.
WITH current_orders AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v
WHERE rn = 1
),
order_months AS (
    SELECT order_id, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month FROM current_orders
)
, per_type AS (
    SELECT m.month, p.payment_type, COUNT(*) AS payments, CAST(SUM(p.payment_value) AS DECIMAL(28, 2)) AS value
    FROM (SELECT DISTINCT * FROM payments) p
    LEFT JOIN order_months m ON m.order_id = p.order_id
    GROUP BY m.month, p.payment_type
), totals AS (
    SELECT *, SUM(value) OVER (PARTITION BY month) AS month_value FROM per_type
)
SELECT month, payment_type, CAST(payments AS BIGINT) AS payments, value,
       CASE WHEN (CAST((month_value) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((value) * 100 AS HUGEINT) * 10000) * sign(CAST((month_value) * 100 AS HUGEINT)) * ((2 * abs(CAST((value) * 100 AS HUGEINT) * 10000) + abs(CAST((month_value) * 100 AS HUGEINT))) // (2 * abs(CAST((month_value) * 100 AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END AS share
FROM totals
