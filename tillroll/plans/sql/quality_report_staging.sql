-- The nineteen declared checks of the staging models and their failure counts.
WITH stage_reviews AS (
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_ts, review_answer_ts
    FROM (
        SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
               review_creation_date AS review_creation_ts, review_answer_timestamp AS review_answer_ts,
               row_number() OVER (
                   PARTITION BY review_id
                   ORDER BY coalesce(review_answer_timestamp, review_creation_date) DESC NULLS FIRST,
                            order_id ASC NULLS FIRST, review_score ASC NULLS FIRST,
                            review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST,
                            review_creation_date ASC NULLS FIRST, review_answer_timestamp ASC NULLS FIRST
               ) AS rn
        FROM order_reviews
    ) ranked
    WHERE rn = 1
)
, r AS (
    SELECT 'stage_orders' AS model, 'not_null' AS "check", 'order_id' AS "column", COUNT(*) FILTER (WHERE order_id IS NULL) AS failures FROM order_headers
    UNION ALL SELECT 'stage_orders', 'not_null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM order_headers
    UNION ALL SELECT 'stage_orders', 'not_null', 'order_purchase_ts', COUNT(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM order_headers
    UNION ALL SELECT 'stage_orders', 'unique', 'order_id', (SELECT COUNT(*) FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'stage_order_items', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM order_items
    UNION ALL SELECT 'stage_order_items', 'not_null', 'order_item_id', COUNT(*) FILTER (WHERE order_item_id IS NULL) FROM order_items
    UNION ALL SELECT 'stage_order_items', 'not_null', 'price', COUNT(*) FILTER (WHERE price IS NULL) FROM order_items
    UNION ALL SELECT 'stage_customers', 'not_null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM customers
    UNION ALL SELECT 'stage_customers', 'unique', 'customer_id', (SELECT COUNT(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'stage_payments', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM payments
    UNION ALL SELECT 'stage_payments', 'not_null', 'payment_value', COUNT(*) FILTER (WHERE payment_value IS NULL) FROM payments
    UNION ALL SELECT 'stage_products', 'not_null', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 'stage_products', 'unique', 'product_id', (SELECT COUNT(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'stage_sellers', 'not_null', 'seller_id', COUNT(*) FILTER (WHERE seller_id IS NULL) FROM sellers
    UNION ALL SELECT 'stage_sellers', 'unique', 'seller_id', (SELECT COUNT(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
    UNION ALL SELECT 'stage_reviews', 'not_null', 'review_id', COUNT(*) FILTER (WHERE review_id IS NULL) FROM stage_reviews
    UNION ALL SELECT 'stage_reviews', 'not_null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM stage_reviews
    UNION ALL SELECT 'stage_reviews', 'not_null', 'review_score', COUNT(*) FILTER (WHERE review_score IS NULL) FROM stage_reviews
    UNION ALL SELECT 'stage_reviews', 'unique', 'review_id', (SELECT COUNT(*) FROM (SELECT review_id FROM stage_reviews WHERE review_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
)
SELECT model, "check", "column", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
