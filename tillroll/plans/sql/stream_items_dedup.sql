-- Distinct order line rows.
SELECT DISTINCT * FROM order_items
