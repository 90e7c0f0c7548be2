-- Sales per purchase date, canceled and unavailable orders left out.
WITH lines AS (
  SELECT
    order_id,
    count(order_item_id) AS items,
    sum(price) AS revenue,
    sum(freight_value) AS freight
  FROM {order_items}
  LEFT JOIN {products} USING (product_id)
  LEFT JOIN {sellers} USING (seller_id)
  GROUP BY order_id
),
per_order AS (
  SELECT
    CAST(order_purchase_timestamp AS date) AS order_date,
    order_id,
    sum(coalesce(items, 0)) AS items,
    sum(revenue) AS revenue,
    sum(freight) AS freight
  FROM {order_headers}
  LEFT JOIN {customers} USING (customer_id)
  LEFT JOIN lines USING (order_id)
  WHERE order_status NOT IN ('canceled', 'unavailable')
  GROUP BY ALL
),
per_day AS (
  SELECT
    order_date,
    count(order_id) AS orders,
    sum(items) AS items,
    CAST(sum(revenue) AS decimal(18, 2)) AS revenue,
    CAST(sum(freight) AS decimal(18, 2)) AS freight
  FROM per_order
  GROUP BY order_date
)
SELECT
  *,
  CAST(CASE
    WHEN revenue IS NULL THEN NULL
    WHEN orders = 0 THEN 0
    ELSE round(revenue / CAST(orders AS decimal(20, 0)), 6)
  END AS decimal(38, 6)) AS aov
FROM per_day
