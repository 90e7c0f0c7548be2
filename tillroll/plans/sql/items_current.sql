-- Latest landed version of each order line (rows equal in key and arrival are copies).
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts, price, freight_value, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC) AS rn
    FROM order_items
) v
WHERE rn = 1
