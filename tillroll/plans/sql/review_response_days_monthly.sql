-- How fast reviews are answered, per purchase month of the reviewed order.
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
),
current_orders AS (
SELECT order_id, customer_id, order_status, order_purchase_timestamp AS order_purchase_ts, order_approved_at AS order_approved_ts, order_delivered_carrier_date AS order_delivered_carrier_ts, order_delivered_customer_date AS order_delivered_customer_ts, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
    FROM order_headers
) v
WHERE rn = 1
),
order_months AS (
    SELECT order_id, CAST(date_trunc('month', order_purchase_ts) AS DATE) AS month FROM current_orders
)
, answered AS (
    SELECT m.month,
           CAST(epoch_us(r.review_answer_ts) - epoch_us(r.review_creation_ts) AS DOUBLE) / 86400000000.0 AS days
    FROM stage_reviews r LEFT JOIN order_months m ON m.order_id = r.order_id
    WHERE r.review_answer_ts IS NOT NULL AND r.review_creation_ts IS NOT NULL
), agg AS (
    SELECT month, COUNT(*) AS answered, AVG(days) AS avg_days, COUNT(*) FILTER (WHERE days <= 2.0) AS fast
    FROM answered GROUP BY month
)
SELECT month, CAST(answered AS BIGINT) AS answered, avg_days,
       CASE WHEN (CAST(answered AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(fast AS HUGEINT) * 10000) * sign(CAST(answered AS HUGEINT)) * ((2 * abs(CAST(fast AS HUGEINT) * 10000) + abs(CAST(answered AS HUGEINT))) // (2 * abs(CAST(answered AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END AS answered_within_share
FROM agg
