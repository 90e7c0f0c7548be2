-- Daily sales rolled up to calendar months.
WITH per_month AS (
  SELECT
    CAST(trunc(order_date, 'month') AS date) AS month,
    sum(orders) AS orders,
    sum(items) AS items,
    CAST(sum(revenue) AS decimal(18, 2)) AS revenue,
    CAST(sum(freight) AS decimal(18, 2)) AS freight
  FROM {sales_daily}
  GROUP BY ALL
)
SELECT
  *,
  CAST(round(try_divide(revenue, CAST(orders AS decimal(20, 0))), 6) AS decimal(38, 6)) AS aov,
  CAST(round(try_divide(revenue, CAST(items AS decimal(20, 0))), 6) AS decimal(38, 6)) AS price_per_item,
  CAST(round(try_divide(CAST(items AS decimal(20, 0)), CAST(orders AS decimal(20, 0))), 6) AS decimal(38, 6)) AS items_per_order
FROM per_month
