-- Staged line prices that a decimal(6,2) price column cannot hold.
SELECT order_id, order_item_id, 'price' AS column_name, CAST(price AS VARCHAR) AS value
FROM order_items WHERE abs(price) >= 10000
