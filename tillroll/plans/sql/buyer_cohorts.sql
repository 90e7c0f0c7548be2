WITH current_orders AS (
  SELECT DISTINCT ON (order_id) * FROM order_headers ORDER BY order_id, ingested_at DESC
),
months AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
  FROM current_orders JOIN customers USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL
),
joined AS (SELECT person, month, min(month) OVER (PARTITION BY person) AS cohort FROM months),
sizes AS (SELECT cohort, count(DISTINCT person) AS buyers FROM joined GROUP BY cohort),
counted AS (SELECT cohort, month, count(*) AS active FROM joined GROUP BY cohort, month)
SELECT
  CAST(cohort AS date) AS cohort,
  CAST(date_diff('month', cohort, month) AS int) AS months_since,
  buyers,
  active,
  CAST(CAST((active * 20000 + buyers) // (2 * buyers) AS decimal(18, 0)) * 0.0001 AS decimal(18, 4)) AS retention
FROM counted JOIN sizes USING (cohort)
