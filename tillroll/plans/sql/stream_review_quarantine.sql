-- Review rows with a missing or impossible score, with the reason.
SELECT review_id, order_id, review_score, ingested_at,
       CASE WHEN review_score IS NULL THEN 'null_score' ELSE 'score_out_of_range' END AS reason
FROM order_reviews
WHERE review_score IS NULL OR review_score < 1 OR review_score > 5
