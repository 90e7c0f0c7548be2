-- Raw review ids occurring in more than one row, with their counts.
SELECT review_id, CAST(COUNT(*) AS BIGINT) AS n
FROM order_reviews WHERE review_id IS NOT NULL
GROUP BY review_id HAVING COUNT(*) > 1
