-- Orders with the buyer's person id and the purchase date; unknown buyers kept.
WITH orders_enriched AS (
    SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state,
           CAST(o.order_purchase_timestamp AS DATE) AS order_date,
           o.order_purchase_timestamp AS order_purchase_ts,
           o.order_approved_at AS order_approved_ts,
           o.order_delivered_carrier_date AS order_delivered_carrier_ts,
           o.order_delivered_customer_date AS order_delivered_customer_ts,
           CAST(o.order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
           o.order_status
    FROM order_headers o
    LEFT JOIN customers c ON c.customer_id = o.customer_id
)
SELECT order_id, customer_id, customer_unique_id, order_date, order_purchase_ts,
       order_approved_ts, order_delivered_carrier_ts, order_delivered_customer_ts,
       order_estimated_delivery_date, order_status
FROM orders_enriched
