-- Per order, current line totals against distinct payments.
WITH current_items AS (
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts, price, freight_value, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC) AS rn
    FROM order_items
) v
WHERE rn = 1
)
, lines AS (
    SELECT order_id, CAST(SUM(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(20, 2)) AS line_total
    FROM current_items GROUP BY order_id
), paid AS (
    SELECT order_id, CAST(SUM(coalesce(payment_value, 0)) AS DECIMAL(20, 2)) AS paid
    FROM (SELECT DISTINCT * FROM payments) p GROUP BY order_id
)
SELECT coalesce(l.order_id, p.order_id) AS order_id, l.line_total, p.paid,
       CAST(p.paid - l.line_total AS DECIMAL(21, 2)) AS diff,
       coalesce(abs(p.paid - l.line_total) <= 0.01, false) AS matched
FROM lines l FULL OUTER JOIN paid p ON p.order_id = l.order_id
