-- The three highest-revenue categories in each month.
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
category_sales AS (
    SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS month, c.product_category_name_english AS category,
           CAST(COUNT(DISTINCT s.order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS items,
           CAST(SUM(s.price) AS DECIMAL(18, 2)) AS revenue
    FROM sale_rows s
    LEFT JOIN category_names c ON c.product_category_name = s.product_category_name
    WHERE s.order_item_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, rank, category, revenue
FROM (
    SELECT month, category, revenue,
           CAST(row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, category ASC) AS INTEGER) AS rank
    FROM category_sales WHERE category IS NOT NULL AND month IS NOT NULL
) r
WHERE rank <= 3
