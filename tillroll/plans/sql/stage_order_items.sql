-- Staged order lines: one row per raw line row.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts,
       CAST(price AS DECIMAL(18, 2)) AS price, CAST(freight_value AS DECIMAL(18, 2)) AS freight_value
FROM order_items
