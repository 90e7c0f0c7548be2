-- Delivered orders, on-time share and mean days to deliver per purchase month and seller state.
WITH current_orders AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v
WHERE rn = 1
),
current_items AS (
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts, price, freight_value, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC) AS rn
    FROM order_items
) v
WHERE rn = 1
)
, orders AS (
    SELECT order_id, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month,
           order_delivered_customer_ts < CAST(order_estimated_delivery_date + INTERVAL 1 DAY AS TIMESTAMP) AS on_time,
           CAST(epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts) AS DOUBLE) / 86400000000.0 AS days
    FROM current_orders
    WHERE order_purchase_ts IS NOT NULL AND order_delivered_customer_ts IS NOT NULL
), states AS (
    SELECT DISTINCT seller_id, upper(regexp_replace(seller_state, '^\s+|\s+$', '', 'g')) AS state FROM sellers
), order_states AS (
    SELECT DISTINCT l.order_id, s.state
    FROM (SELECT DISTINCT order_id, seller_id FROM current_items) l
    LEFT JOIN states s ON s.seller_id = l.seller_id
), agg AS (
    SELECT o.month, k.state, COUNT(*) AS delivered, COUNT(*) FILTER (WHERE o.on_time) AS on_time, AVG(o.days) AS avg_days
    FROM orders o JOIN order_states k ON k.order_id = o.order_id
    GROUP BY o.month, k.state
)
SELECT month, state, CAST(delivered AS BIGINT) AS delivered, CAST(on_time AS BIGINT) AS on_time,
       CASE WHEN (CAST(delivered AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(on_time AS HUGEINT) * 10000) * sign(CAST(delivered AS HUGEINT)) * ((2 * abs(CAST(on_time AS HUGEINT) * 10000) + abs(CAST(delivered AS HUGEINT))) // (2 * abs(CAST(delivered AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END AS on_time_share, avg_days
FROM agg
