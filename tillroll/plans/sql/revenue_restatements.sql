-- Every close computed from scratch, from the rows known before it.
WITH closes AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', least((SELECT min(ingested_at) FROM order_headers), (SELECT min(ingested_at) FROM order_items)))),
    (SELECT greatest((SELECT max(ingested_at) FROM order_headers), (SELECT max(ingested_at) FROM order_items)) + INTERVAL 1 MONTH),
    INTERVAL 1 MONTH
  )) AS closed_on
),
orders AS (
  SELECT closed_on, order_id, order_status, order_purchase_timestamp,
    row_number() OVER (PARTITION BY closed_on, order_id ORDER BY ingested_at DESC) AS n
  FROM closes JOIN order_headers ON ingested_at < closed_on
),
lines AS (
  SELECT closed_on, order_id, price,
    row_number() OVER (PARTITION BY closed_on, order_id, order_item_id ORDER BY ingested_at DESC) AS n
  FROM closes JOIN order_items ON ingested_at < closed_on
),
known AS (
  SELECT closed_on, date_trunc('month', order_purchase_timestamp) AS month, sum(coalesce(price, 0)) AS revenue
  FROM (SELECT * FROM orders WHERE n = 1 AND order_status NOT IN ('canceled', 'unavailable'))
  JOIN (SELECT * FROM lines WHERE n = 1) USING (closed_on, order_id)
  GROUP BY ALL
),
months AS (SELECT DISTINCT month FROM known),
compared AS (
  SELECT m.month, c.closed_on, coalesce(k.revenue, 0) AS revenue,
    coalesce(k.revenue, 0) - coalesce(lag(k.revenue) OVER (PARTITION BY m.month ORDER BY c.closed_on), 0) AS change
  FROM months m CROSS JOIN closes c
  LEFT JOIN known k ON k.closed_on = c.closed_on AND k.month IS NOT DISTINCT FROM m.month
)
SELECT CAST(month AS date) AS month, CAST(closed_on AS date) AS closed_on, revenue, change FROM compared WHERE change != 0
