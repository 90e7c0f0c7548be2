-- Raw order rows set aside before staging, with the first check each breaks.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, ingested_at,
       CASE WHEN order_id IS NULL THEN 'null_order_id'
            WHEN customer_id IS NULL THEN 'null_customer_id'
            WHEN order_purchase_timestamp IS NULL THEN 'null_purchase_time'
            ELSE 'repeated_order_id' END AS reason
FROM (SELECT *, COUNT(*) OVER (PARTITION BY order_id) AS n FROM order_headers) o
WHERE order_id IS NULL OR customer_id IS NULL OR order_purchase_timestamp IS NULL OR n > 1
