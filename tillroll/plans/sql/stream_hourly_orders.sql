-- Orders per purchase hour, leaving out rows landing more than 48 hours after purchase.
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS order_rows
FROM order_headers
WHERE order_purchase_timestamp IS NOT NULL AND ingested_at <= order_purchase_timestamp + INTERVAL 48 HOUR
GROUP BY 1
