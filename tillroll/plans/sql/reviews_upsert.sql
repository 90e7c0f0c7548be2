-- Latest landed version of each review on each order.
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date AS review_creation_ts, review_answer_timestamp AS review_answer_ts, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, order_id ORDER BY ingested_at DESC) AS rn
    FROM order_reviews
) v
WHERE rn = 1
