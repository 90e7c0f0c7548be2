-- Orders, revenue and order value per purchase month and buyer state.
WITH orders_enriched AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state,
           CAST(o.order_purchase_timestamp AS DATE) AS order_date,
           o.order_purchase_timestamp AS order_purchase_ts,
           o.order_approved_at AS order_approved_ts,
           o.order_delivered_carrier_date AS order_delivered_carrier_ts,
           o.order_delivered_customer_date AS order_delivered_customer_ts,
           CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
           o.order_status
    FROM order_headers o
    LEFT JOIN customers c ON c.customer_id = o.customer_id
),
items_enriched AS (
    SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id,
           s.seller_state, s.seller_city, i.price, i.freight_value, i.price + i.freight_value AS item_total
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
),
sale_rows AS (
    SELECT o.order_date, o.order_id, o.customer_state, i.order_item_id, i.product_id,
           i.product_category_name, i.seller_id, i.seller_state, i.price, i.freight_value
    FROM orders_enriched o
    LEFT JOIN items_enriched i ON i.order_id = o.order_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
)
SELECT month, state, CAST(orders AS BIGINT) AS orders, revenue,
       CASE WHEN (CAST(orders AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT)) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT)) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) END AS aov
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS state,
           COUNT(DISTINCT order_id) AS orders, CAST(SUM(price) AS DECIMAL(18, 2)) AS revenue
    FROM sale_rows GROUP BY 1, 2
) a
