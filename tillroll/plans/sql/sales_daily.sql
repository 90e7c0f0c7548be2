-- Daily sales over the landing tables: selling order rows (with every matching
-- buyer record) left-joined with their lines (with every matching product and
-- seller record), grouped by purchase date.
WITH orders_enriched AS (
    SELECT o.order_id, o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS order_date
    FROM order_headers o
    LEFT JOIN customers c ON c.customer_id = o.customer_id
),
items_enriched AS (
    SELECT i.order_id, i.order_item_id, i.price, i.freight_value
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
),
sale_rows AS (
    SELECT o.order_date, o.order_id, i.order_item_id, i.price, i.freight_value
    FROM orders_enriched o
    LEFT JOIN items_enriched i ON i.order_id = o.order_id
    WHERE o.order_status IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
),
daily AS (
    SELECT order_date,
           COUNT(DISTINCT order_id) AS orders,
           COUNT(order_item_id) AS items,
           CAST(SUM(price) AS DECIMAL(18, 2)) AS revenue,
           CAST(SUM(freight_value) AS DECIMAL(18, 2)) AS freight
    FROM sale_rows
    GROUP BY order_date
)
SELECT order_date,
       CAST(orders AS BIGINT) AS orders,
       CAST(items AS BIGINT) AS items,
       revenue,
       freight,
       CASE
           WHEN revenue IS NULL THEN NULL
           WHEN orders = 0 THEN CAST(0 AS DECIMAL(38, 6))
           -- revenue in cents over orders, rounded half away from zero to 1e-6, in integers
           ELSE CAST(sign(CAST(revenue * 100 AS HUGEINT))
                     * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + orders) // (2 * orders))
                     AS DECIMAL(38, 0)) * CAST(0.000001 AS DECIMAL(38, 6))
       END AS aov
FROM daily
ORDER BY order_date NULLS LAST
