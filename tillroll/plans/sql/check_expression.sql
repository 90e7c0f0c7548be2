-- Staged lines whose freight is not below their price.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts, price, freight_value
FROM order_items WHERE NOT (freight_value < price)
