-- Current orders per purchase month and status, status compared without case or surrounding spaces.
WITH current_orders AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v
WHERE rn = 1
)
SELECT CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month,
       lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status,
       CAST(COUNT(*) AS BIGINT) AS orders
FROM current_orders
GROUP BY 1, 2
