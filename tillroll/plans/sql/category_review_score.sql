-- Review scores of orders holding each English category.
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
current_items AS (
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date AS shipping_limit_ts, price, freight_value, ingested_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC) AS rn
    FROM order_items
) v
WHERE rn = 1
)
, labels AS (
    SELECT DISTINCT product_id, product_category_name FROM products
), categories AS (
    SELECT DISTINCT i.order_id, c.product_category_name_english AS category
    FROM current_items i
    LEFT JOIN labels l ON l.product_id = i.product_id
    LEFT JOIN category_names c ON c.product_category_name = l.product_category_name
), agg AS (
    SELECT k.category, COUNT(*) AS reviews, COUNT(r.review_score) AS scored, SUM(r.review_score) AS score_sum,
           COUNT(*) FILTER (WHERE r.review_score IN (1, 2)) AS low
    FROM stage_reviews r JOIN categories k ON k.order_id = r.order_id
    GROUP BY k.category
)
SELECT category, CAST(reviews AS BIGINT) AS reviews, CAST(scored AS BIGINT) AS scored,
       CASE WHEN (CAST(scored AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(score_sum AS HUGEINT) * 10000) * sign(CAST(scored AS HUGEINT)) * ((2 * abs(CAST(score_sum AS HUGEINT) * 10000) + abs(CAST(scored AS HUGEINT))) // (2 * abs(CAST(scored AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END AS avg_score,
       CASE WHEN (CAST(scored AS HUGEINT)) = 0 THEN NULL ELSE CAST(CAST(sign(CAST(low AS HUGEINT) * 10000) * sign(CAST(scored AS HUGEINT)) * ((2 * abs(CAST(low AS HUGEINT) * 10000) + abs(CAST(scored AS HUGEINT))) // (2 * abs(CAST(scored AS HUGEINT)))) AS DECIMAL(20, 0)) * CAST(0.0001 AS DECIMAL(18, 4)) AS DECIMAL(18, 4)) END AS low_share
FROM agg
