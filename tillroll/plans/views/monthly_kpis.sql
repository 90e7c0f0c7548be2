-- Monthly measures, ratios and the moving average of revenue over three rows.
SELECT
  month,
  orders,
  items,
  revenue,
  freight,
  CAST(round(try_divide(revenue, CAST(orders AS decimal(20, 0))), 2) AS decimal(18, 2)) AS aov,
  CAST(round(try_divide(revenue, CAST(items AS decimal(20, 0))), 4) AS decimal(18, 4)) AS price_per_item,
  CAST(round(try_divide(CAST(items AS decimal(20, 0)), CAST(orders AS decimal(20, 0))), 4) AS decimal(18, 4)) AS items_per_order,
  CAST(round(try_divide(
    CAST(sum(revenue) OVER recent AS decimal(28, 2)),
    CAST(count(revenue) OVER recent AS decimal(20, 0))
  ), 2) AS decimal(18, 2)) AS revenue_ma_3m
FROM {sales_monthly}
WINDOW recent AS (ORDER BY month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
