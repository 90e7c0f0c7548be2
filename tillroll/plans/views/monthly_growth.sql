-- Revenue with its growth against the row before and the capped growth over twelve rows.
SELECT
  month,
  revenue,
  revenue_ma_3m,
  CAST(round(try_divide(
    revenue - lag(revenue) OVER series,
    lag(revenue) OVER series
  ), 4) AS decimal(18, 4)) AS mom_pct,
  yoy_capped AS yoy_ma3_pct
FROM {yoy_anomalies}
WINDOW series AS (ORDER BY month ASC NULLS LAST)
