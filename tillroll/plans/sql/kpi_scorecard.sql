-- Dictionary KPIs per month from true distinct order counts, tested against their ranges.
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
, m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(price) AS revenue,
           COUNT(order_item_id) AS items, COUNT(DISTINCT order_id) AS orders
    FROM sale_rows GROUP BY 1
), v AS (
    SELECT m.month, k.kpi, k.acceptable_range,
           CASE WHEN m.revenue IS NULL THEN NULL
                WHEN k.kpi = 'aov' THEN CASE WHEN (CAST(m.orders AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((m.revenue) * 100 AS HUGEINT) * 100) * sign(CAST(m.orders AS HUGEINT)) * ((2 * abs(CAST((m.revenue) * 100 AS HUGEINT) * 100) + abs(CAST(m.orders AS HUGEINT))) // (2 * abs(CAST(m.orders AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END
                WHEN k.kpi = 'price_per_item' THEN CASE WHEN (CAST(m.items AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST((m.revenue) * 100 AS HUGEINT) * 100) * sign(CAST(m.items AS HUGEINT)) * ((2 * abs(CAST((m.revenue) * 100 AS HUGEINT) * 100) + abs(CAST(m.items AS HUGEINT))) // (2 * abs(CAST(m.items AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END
                WHEN k.kpi = 'items_per_order' THEN CASE WHEN (CAST(m.orders AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(m.items AS HUGEINT) * 10000) * sign(CAST(m.orders AS HUGEINT)) * ((2 * abs(CAST(m.items AS HUGEINT) * 10000) + abs(CAST(m.orders AS HUGEINT))) // (2 * abs(CAST(m.orders AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END
           END AS value
    FROM m CROSS JOIN kpi_definitions k
)
SELECT month, kpi, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN acceptable_range LIKE '>=%' THEN value >= CAST(trim(substr(acceptable_range, 3)) AS DECIMAL(38, 10))
            ELSE value BETWEEN CAST(split_part(acceptable_range, '-', 1) AS DECIMAL(38, 10))
                           AND CAST(split_part(acceptable_range, '-', 2) AS DECIMAL(38, 10))
       END AS in_range
FROM v
