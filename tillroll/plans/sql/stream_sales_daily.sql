-- Daily sales over the current version of each order and line.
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
, selling AS (
    SELECT order_id, CAST(order_purchase_ts AS DATE) AS order_date FROM current_orders
    WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
), lines AS (
    SELECT s.order_id, s.order_date, i.price, i.freight_value, i.order_item_id
    FROM selling s LEFT JOIN current_items i ON i.order_id = s.order_id
), d AS (
    SELECT order_date, COUNT(DISTINCT order_id) AS orders, COUNT(order_item_id) AS items,
           SUM(price) AS revenue, SUM(freight_value) AS freight
    FROM lines GROUP BY order_date
)
SELECT order_date, CAST(orders AS BIGINT) AS orders, CAST(items AS BIGINT) AS items,
       CAST(revenue AS DECIMAL(18, 2)) AS revenue, CAST(freight AS DECIMAL(18, 2)) AS freight,
       CAST(CASE WHEN (CAST(orders AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT) * 10000) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT) * 10000) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) END AS DECIMAL(38, 6)) AS aov
FROM d
