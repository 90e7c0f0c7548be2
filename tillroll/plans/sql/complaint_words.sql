WITH latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY review_id
    ORDER BY coalesce(review_answer_timestamp, review_creation_date) DESC NULLS FIRST, order_id NULLS FIRST,
      review_score NULLS FIRST, review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
      review_creation_date NULLS FIRST, review_answer_timestamp NULLS FIRST
  ) AS n
  FROM order_reviews
),
rated AS (
  SELECT row_number() OVER () AS id, review_score IN (1, 2) AS low, review_comment_message AS message
  FROM latest WHERE n = 1 AND review_score IS NOT NULL AND review_comment_message IS NOT NULL
),
words AS (SELECT DISTINCT id, low, lower(unnest(regexp_extract_all(message, '\p{L}[\p{L}\p{M}]*'))) AS word FROM rated),
counted AS (
  SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
    (SELECT count(*) FROM rated) AS all_reviews, (SELECT count(*) FILTER (low) FROM rated) AS all_low
  FROM words GROUP BY word
)
SELECT word, reviews, low_reviews,
  CAST(CAST((low_reviews * 20000 + reviews) // (2 * reviews) AS decimal(18, 0)) * 0.0001 AS decimal(18, 4)) AS low_share,
  CASE WHEN all_low > 0 THEN CAST(
    CAST((low_reviews * all_reviews * 20000 + reviews * all_low) // (2 * reviews * all_low) AS decimal(18, 0)) * 0.0001
  AS decimal(18, 4)) END AS lift
FROM counted
