-- Seven-row moving average of daily revenue.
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
),
daily AS (
    SELECT order_date,
           COUNT(DISTINCT order_id) AS orders,
           COUNT(order_item_id) AS items,
           SUM(price) AS revenue,
           SUM(freight_value) AS freight
    FROM sale_rows
    GROUP BY order_date
),
sales_daily AS (
    SELECT order_date,
           CAST(orders AS BIGINT) AS orders,
           CAST(items AS BIGINT) AS items,
           CAST(revenue AS DECIMAL(18, 2)) AS revenue,
           CAST(freight AS DECIMAL(18, 2)) AS freight,
           CASE WHEN revenue IS NULL THEN NULL
                WHEN orders = 0 THEN CAST(0 AS DECIMAL(38, 6))
                ELSE CAST(CASE WHEN (CAST(orders AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((revenue) * 100 AS HUGEINT) * 10000) * sign(CAST(orders AS HUGEINT)) * ((2 * abs(CAST((revenue) * 100 AS HUGEINT) * 10000) + abs(CAST(orders AS HUGEINT))) // (2 * abs(CAST(orders AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.000001 AS DECIMAL(18, 6)) AS DECIMAL(38, 6)) END AS DECIMAL(38, 6))
           END AS aov
    FROM daily
)
SELECT order_date, revenue, CASE WHEN (CAST(n7 AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(s7) * sign(CAST(n7 AS HUGEINT)) * ((2 * abs(s7) + abs(CAST(n7 AS HUGEINT))) // (2 * abs(CAST(n7 AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.01 AS DECIMAL(18, 2)) AS DECIMAL(18, 2)) END AS revenue_ma_7
FROM (
    SELECT order_date, revenue,
           SUM(CAST(revenue * 100 AS HUGEINT)) OVER w AS s7, COUNT(revenue) OVER w AS n7
    FROM sales_daily
    WINDOW w AS (ORDER BY order_date ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) t
ORDER BY order_date ASC NULLS LAST
