WITH current_lines AS (
  SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items ORDER BY order_id, order_item_id, ingested_at DESC
),
held AS (
  SELECT DISTINCT order_id, product_category_name_english AS category
  FROM current_lines JOIN products USING (product_id) JOIN category_names USING (product_category_name)
),
sizes AS (SELECT category, count(*) AS orders FROM held GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.category < b.category
  GROUP BY ALL
),
counted AS (
  SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
    CAST(together AS hugeint) * (SELECT count(DISTINCT order_id) FROM held) AS num,
    CAST(a.orders AS hugeint) * b.orders AS den
  FROM pairs p JOIN sizes a ON a.category = category_a JOIN sizes b ON b.category = category_b
)
SELECT category_a, category_b, together, orders_a, orders_b,
  CAST(CAST((num * 20000 + den) // (2 * den) AS decimal(18, 0)) * 0.0001 AS decimal(18, 4)) AS lift
FROM counted
