-- Order and line-number pairs repeated among the enriched lines.
WITH items_enriched AS (
    SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id,
           s.seller_state, s.seller_city, i.price, i.freight_value, i.price + i.freight_value AS item_total
    FROM order_items i
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN sellers s ON s.seller_id = i.seller_id
)
SELECT order_id, order_item_id, CAST(COUNT(*) AS BIGINT) AS n
FROM items_enriched GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
