SELECT 'order_items.order_id' AS child, 'order_headers.order_id' AS parent, count(*) AS orphans, count(DISTINCT order_id) AS orphan_values, count(*) = 0 AS passed
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'payments.order_id' AS child, 'order_headers.order_id' AS parent, count(*) AS orphans, count(DISTINCT order_id) AS orphan_values, count(*) = 0 AS passed
FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews.order_id' AS child, 'order_headers.order_id' AS parent, count(*) AS orphans, count(DISTINCT order_id) AS orphan_values, count(*) = 0 AS passed
FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_headers.customer_id' AS child, 'customers.customer_id' AS parent, count(*) AS orphans, count(DISTINCT customer_id) AS orphan_values, count(*) = 0 AS passed
FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id' AS child, 'products.product_id' AS parent, count(*) AS orphans, count(DISTINCT product_id) AS orphan_values, count(*) = 0 AS passed
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.seller_id' AS child, 'sellers.seller_id' AS parent, count(*) AS orphans, count(DISTINCT seller_id) AS orphan_values, count(*) = 0 AS passed
FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'products.product_category_name' AS child, 'category_names.product_category_name' AS parent, count(*) AS orphans, count(DISTINCT product_category_name) AS orphan_values, count(*) = 0 AS passed
FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL)
