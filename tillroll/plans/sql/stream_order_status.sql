-- Latest status of each order and the number of distinct versions seen.
SELECT order_id, order_status, order_purchase_timestamp, ingested_at, versions
FROM (
    SELECT order_id, order_status, order_purchase_timestamp, ingested_at,
           COUNT(DISTINCT ingested_at) OVER (PARTITION BY order_id) AS versions,
           row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v WHERE rn = 1
