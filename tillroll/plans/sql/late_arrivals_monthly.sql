-- Order rows and lines landing more than 48 hours after purchase, per purchase month.
WITH o AS (
    SELECT * FROM order_headers WHERE order_purchase_timestamp IS NOT NULL
), order_side AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, COUNT(*) AS order_rows,
           COUNT(*) FILTER (WHERE ingested_at > order_purchase_timestamp + INTERVAL 48 HOUR) AS late_order_rows
    FROM o GROUP BY 1
), first_purchase AS (
    SELECT order_id, MIN(order_purchase_timestamp) AS purchase FROM o GROUP BY order_id
), line_side AS (
    SELECT CAST(date_trunc('month', f.purchase) AS DATE) AS month, COUNT(*) AS line_rows,
           COUNT(*) FILTER (WHERE i.ingested_at > f.purchase + INTERVAL 48 HOUR) AS late_line_rows
    FROM order_items i JOIN first_purchase f ON f.order_id = i.order_id GROUP BY 1
)
SELECT coalesce(a.month, b.month) AS month,
       CAST(coalesce(order_rows, 0) AS BIGINT) AS order_rows, CAST(coalesce(late_order_rows, 0) AS BIGINT) AS late_order_rows,
       CAST(coalesce(line_rows, 0) AS BIGINT) AS line_rows, CAST(coalesce(late_line_rows, 0) AS BIGINT) AS late_line_rows
FROM order_side a FULL OUTER JOIN line_side b ON a.month IS NOT DISTINCT FROM b.month
