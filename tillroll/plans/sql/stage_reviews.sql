-- Latest review row per review id: answer time, else creation time, NULL newest.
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
SELECT * FROM stage_reviews
