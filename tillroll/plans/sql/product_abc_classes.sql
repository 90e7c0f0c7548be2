WITH products_sold AS (
  SELECT i.product_id, CAST(coalesce(sum(i.price), 0) AS decimal(18, 2)) AS revenue
  FROM order_headers o
  LEFT JOIN customers c USING (customer_id)
  JOIN order_items i ON i.order_id = o.order_id
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN sellers s ON s.seller_id = i.seller_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable') AND i.product_id IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER best AS rank, sum(revenue) OVER best AS through, sum(revenue) OVER () AS total
  FROM products_sold
  WINDOW best AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT
  product_id,
  rank,
  revenue,
  -- Cents times 10,000 are divided as whole numbers, so that halves round exactly.
  CASE WHEN total != 0 THEN CAST(
    CAST((CAST(through * 100 AS hugeint) * 20000 + CAST(total * 100 AS hugeint)) // (2 * CAST(total * 100 AS hugeint)) AS decimal(18, 0)) * 0.0001
  AS decimal(18, 4)) END AS cum_share,
  CASE
    WHEN total != 0 AND (through - revenue) * 100 < total * 80 THEN 'A'
    WHEN total != 0 AND (through - revenue) * 100 < total * 95 THEN 'B'
    ELSE 'C'
  END AS class
FROM ranked
