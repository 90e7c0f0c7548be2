-- Growth of the moving average against the one twelve rows before, capped, with flags.
WITH averaged AS (
  SELECT
    month,
    revenue,
    CAST(sum(revenue) OVER recent AS decimal(20, 2)) AS total,
    CAST(count(revenue) OVER recent AS decimal(3, 0)) AS months
  FROM {sales_monthly}
  WINDOW recent AS (ORDER BY month ASC NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
based AS (
  SELECT
    *,
    lag(total, 12) OVER series AS base_total,
    lag(months, 12) OVER series AS base_months
  FROM averaged
  WINDOW series AS (ORDER BY month ASC NULLS LAST)
),
compared AS (
  SELECT
    *,
    try_divide(CAST(base_total AS decimal(28, 2)), CAST(base_months AS decimal(20, 0))) AS base,
    CASE WHEN months > 0 AND base_months > 0
      THEN try_divide(total * base_months - base_total * months, months * base_total)
    END AS growth
  FROM based
  CROSS JOIN (SELECT * FROM {yoy_params} LIMIT 1)
)
SELECT
  month,
  revenue,
  CAST(round(try_divide(CAST(total AS decimal(28, 2)), CAST(months AS decimal(20, 0))), 2) AS decimal(18, 2)) AS revenue_ma_3m,
  CAST(round(base, 2) AS decimal(18, 2)) AS prev12_ma3,
  CAST(round(growth, 4) AS decimal(18, 4)) AS yoy_raw,
  CAST(round(CASE WHEN base != 0 AND base >= min_base
    THEN least(greatest(growth, yoy_floor), yoy_cap)
  END, 4) AS decimal(18, 4)) AS yoy_capped,
  base IS NOT NULL AND base < min_base AS was_base_small,
  CASE WHEN base IS NULL OR base < min_base THEN false ELSE growth < yoy_floor END AS was_capped_low,
  CASE WHEN base IS NULL OR base < min_base THEN false ELSE growth > yoy_cap END AS was_capped_high
FROM compared
